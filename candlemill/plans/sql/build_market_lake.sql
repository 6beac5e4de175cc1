WITH lake AS (
    SELECT exchange, coalesce(i.price_index, m.price_index) AS price_index, m.instrument_type, timestamp,
           instrument_id, volume
    FROM (SELECT DISTINCT * FROM market_data) m LEFT JOIN instruments i USING (instrument_id)
    UNION ALL
    SELECT exchange, replace(lower(index_name), 'usdt', '_usd'), 'index', timestamp, NULL, NULL
    FROM (SELECT DISTINCT * FROM index_data)
)
SELECT exchange AS p_exchange, price_index AS p_price_index, year(timestamp)::INTEGER AS p_year,
       instrument_type AS p_instrument_type, count(*) AS candles, count(DISTINCT instrument_id) AS instruments,
       sum(volume) AS volume, min(timestamp) AS first_timestamp, max(timestamp) AS last_timestamp
FROM lake GROUP BY ALL
