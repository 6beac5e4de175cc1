-- uses: landed_candles landed_bars
WITH candles AS (
    SELECT DISTINCT 'option' AS source, exchange, instrument_id AS series, timestamp, close, true AS is_old
    FROM market_data
    UNION ALL
    (SELECT DISTINCT ON (instrument_id, timestamp) 'option', 'optvenue', instrument_id, timestamp, close, false
     FROM landed_candles JOIN instruments USING (instrument_id)
     LEFT JOIN (SELECT instrument_id, max(timestamp) AS mark FROM market_data GROUP BY ALL) USING (instrument_id)
     WHERE NOT is_complete AND is_active IS NOT NULL
       AND timestamp BETWEEN coalesce(mark + INTERVAL 1 MINUTE, creation_timestamp) AND expiration_timestamp
     ORDER BY fetched_at, response_id, position)
    UNION ALL
    SELECT 'index', exchange, index_name, timestamp, if(b.data_id IS NULL, s.close, b.close), s.data_id IS NOT NULL
    FROM last_bars b FULL JOIN (SELECT DISTINCT * FROM index_data) s USING (index_name, exchange, timestamp)
)
SELECT source, exchange, series, year(timestamp)::INTEGER AS year, count(*) AS candles,
       count(*) FILTER (is_old) AS candles_before, count(*) - count(close) AS null_closes,
       coalesce(sum(close) FILTER (close > 0), 0) AS close_sum, min(timestamp) AS first_timestamp,
       max(timestamp) AS last_timestamp
FROM candles GROUP BY ALL
