-- uses: listed_records
WITH states AS (
    SELECT DISTINCT ON (instrument_id, fetched_at) instrument_id, fetched_at,
           {is_active: terms.is_active, tick_size: terms.tick_size, taker_commission: terms.taker_commission,
            maker_commission: terms.maker_commission, expiration_timestamp: terms.expiration_timestamp} AS state
    FROM listed_records ORDER BY response_id DESC, position DESC
),
changes AS (
    FROM states QUALIFY state IS DISTINCT FROM lag(state) OVER (PARTITION BY instrument_id ORDER BY fetched_at)
)
SELECT instrument_id, (row_number() OVER w)::INTEGER AS version, state.*,
       fetched_at AS valid_from, lead(fetched_at) OVER w AS valid_to
FROM changes WINDOW w AS (PARTITION BY instrument_id ORDER BY fetched_at)
