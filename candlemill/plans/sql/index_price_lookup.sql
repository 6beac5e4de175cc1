-- uses: known_prices
WITH candles AS (
    SELECT DISTINCT ON (price_index, timestamp) replace(lower(index_name), 'usdt', '_usd') AS price_index, timestamp,
           (open + high + low + close) / 4 AS price
    FROM index_data ORDER BY exchange, index_name
),
live AS (
    SELECT DISTINCT ON (price_index) * FROM known_prices WHERE ts <= TIMESTAMP '2025-01-01 12:00:00' ORDER BY ts DESC
)
SELECT request_id,
       CASE WHEN r.ts > TIMESTAMP '2025-01-01 11:00:00' THEN 'live' WHEN r.ts IS NOT NULL THEN 'candle' END AS source,
       CASE source WHEN 'live' THEN l.price WHEN 'candle' THEN c.price END AS price,
       CASE source WHEN 'live' THEN l.ts WHEN 'candle' THEN c.timestamp END AS price_time
FROM price_requests r
ASOF LEFT JOIN candles c ON r.price_index = c.price_index AND r.ts - INTERVAL 60 SECOND <= c.timestamp
LEFT JOIN live l ON r.price_index = l.price_index
