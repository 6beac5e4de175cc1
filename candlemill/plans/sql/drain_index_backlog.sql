-- uses: landed_bars
SELECT index_name, exchange, timestamp::DATE AS day, count(*) AS candles,
       max(timestamp) AS last_timestamp, arg_max_null(close, timestamp) AS last_close
FROM (
    SELECT DISTINCT ON (index_name, exchange, timestamp) *
    FROM landed_bars WHERE bar_interval = '1m'
    ORDER BY fetched_at DESC, response_id DESC, position DESC
)
GROUP BY ALL
