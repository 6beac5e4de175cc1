-- uses: landed_bars index_minutes
SELECT DISTINCT ON (index_name, exchange, minute) index_name, exchange, timestamp, data_id, open, high, low, close
FROM (SELECT *, date_trunc('minute', timestamp) AS minute FROM minute_bars)
JOIN (SELECT index_name, exchange, max(timestamp) AS mark FROM index_data GROUP BY ALL) USING (index_name, exchange)
ANTI JOIN index_minutes USING (index_name, exchange, minute)
WHERE minute < mark
ORDER BY fetched_at, response_id, position
