-- uses: loaded_index
WITH asked AS (
    SELECT base_currency || 'USDT' AS index_name, 'spotalpha' AS exchange,
           min(if(instrument_type = 'reversed', 1, 2)) AS first_run
    FROM instruments WHERE base_currency IS NOT NULL GROUP BY ALL
),
candles AS (
    SELECT index_name, exchange, timestamp, close, 0 AS run FROM index_data
    UNION ALL
    SELECT index_name, exchange, timestamp, close, first_run FROM loaded_index JOIN asked USING (index_name, exchange)
)
SELECT index_name, exchange, first_run,
       count(*) FILTER (run = 1) AS added_first, count(*) FILTER (run = 2) AS added_second,
       count(DISTINCT timestamp) AS candles,
       max(timestamp) AS last_timestamp, arg_max_null(close, timestamp) AS last_close
FROM asked FULL JOIN candles USING (index_name, exchange)
GROUP BY ALL
