-- uses: known_prices
WITH trades AS (
    SELECT instrument_id, max(timestamp) AS last_trade_time, arg_max(close, timestamp) AS last_trade_close
    FROM market_data JOIN instruments USING (instrument_id)
    WHERE volume > 0 AND close IS NOT NULL AND timestamp <= expiration_timestamp GROUP BY ALL
)
SELECT instrument_id, expiration_timestamp, price AS settlement_price,
       CASE WHEN price IS NULL OR strike IS NULL THEN NULL
            WHEN option_type = 'call' THEN greatest(price - strike, 0)
            WHEN option_type = 'put' THEN greatest(strike - price, 0) END AS payoff,
       last_trade_time, last_trade_close
FROM instruments i LEFT JOIN trades USING (instrument_id)
ASOF LEFT JOIN positive_prices p ON i.price_index = p.price_index AND expiration_timestamp >= ts
WHERE expiration_timestamp <= TIMESTAMP '2025-01-01 12:00:00'
