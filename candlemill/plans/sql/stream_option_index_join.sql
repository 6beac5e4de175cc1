WITH trades AS (
    SELECT DISTINCT instrument_id, timestamp, coalesce(i.price_index, m.price_index) AS price_index, close
    FROM market_data m LEFT JOIN instruments i USING (instrument_id) WHERE volume > 0
)
SELECT t.*, last(price ORDER BY ts, tick_id) AS underlying_price, max(ts) AS price_time
FROM trades t LEFT JOIN index_prices p
  ON t.price_index = p.price_index AND price IS NOT NULL AND ts BETWEEN timestamp - INTERVAL 5 MINUTE AND timestamp
GROUP BY ALL
