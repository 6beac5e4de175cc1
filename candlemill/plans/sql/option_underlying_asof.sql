-- uses: known_prices
WITH candles AS (
    SELECT DISTINCT instrument_id, timestamp, coalesce(i.price_index, m.price_index) AS price_index, close, strike
    FROM market_data m LEFT JOIN instruments i USING (instrument_id)
)
SELECT instrument_id, timestamp, c.price_index, close, price AS underlying_price, ts AS price_time,
       strike / nullif(price, 0) AS moneyness
FROM candles c ASOF LEFT JOIN known_prices p ON c.price_index = p.price_index AND timestamp >= ts
