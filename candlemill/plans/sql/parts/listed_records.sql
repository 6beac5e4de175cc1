listing_objects AS (
    SELECT * FROM (
        SELECT response_id, fetched_at, currency, kind AS requested_kind, expired,
               unnest(json_extract(body, '$.result[*]')) AS item,
               generate_subscripts(json_extract(body, '$.result[*]'), 1) AS position
        FROM (SELECT DISTINCT *, try_cast(payload AS JSON) AS body FROM raw_instruments)
    )
    WHERE json_type(item) = 'OBJECT'
),
listed_records AS (
    SELECT * EXCLUDE (fields), fields.instrument_id,
           struct_update(fields, creation_timestamp := epoch_ms(fields.creation_timestamp),
                         expiration_timestamp := epoch_ms(fields.expiration_timestamp)) AS terms
    FROM (
        SELECT *, json_transform(item, '{
            "instrument_id": "VARCHAR", "instrument_name": "VARCHAR", "kind": "VARCHAR",
            "option_type": "VARCHAR", "instrument_type": "VARCHAR", "settlement_period": "VARCHAR",
            "base_currency": "VARCHAR", "quote_currency": "VARCHAR", "counter_currency": "VARCHAR",
            "settlement_currency": "VARCHAR", "price_index": "VARCHAR",
            "tick_size_steps": [{"above_price": "DOUBLE", "tick_size": "DOUBLE"}],
            "min_trade_amount": "DOUBLE", "block_trade_tick_size": "DOUBLE",
            "block_trade_min_trade_amount": "DOUBLE", "block_trade_commission": "DOUBLE",
            "contract_size": "DOUBLE", "taker_commission": "DOUBLE", "maker_commission": "DOUBLE",
            "tick_size": "DOUBLE", "strike": "DOUBLE", "creation_timestamp": "BIGINT",
            "expiration_timestamp": "BIGINT", "is_active": "BOOLEAN", "rfq": "BOOLEAN"}') AS fields
        FROM listing_objects
    )
    WHERE fields.instrument_id IS NOT NULL AND fields.instrument_name IS NOT NULL
),
exchange_fields AS (
    SELECT column_name AS field FROM (DESCRIBE instruments) WHERE column_name NOT IN ('not_found', 'is_complete')
)
