-- uses: known_prices
WITH midnights AS (
    SELECT instrument_id,
           unnest(generate_series(min(timestamp)::DATE + INTERVAL 1 DAY, TIMESTAMP '2025-01-01', INTERVAL 1 DAY))
               AS as_of
    FROM market_data GROUP BY instrument_id
)
SELECT i.instrument_id, as_of, m.timestamp, m.close, p.price AS underlying_price, v.published / 100 AS volatility,
       epoch(expiration_timestamp - as_of) / 3600 AS maturity
FROM instruments i JOIN midnights USING (instrument_id)
ASOF JOIN market_data m ON i.instrument_id = m.instrument_id AND as_of > m.timestamp
ASOF LEFT JOIN known_prices p ON i.price_index = p.price_index AND as_of > p.ts
ASOF LEFT JOIN known_volatility v ON i.base_currency = v.base_currency AND as_of > v.ts
WHERE as_of < expiration_timestamp
