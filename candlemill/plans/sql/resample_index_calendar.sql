WITH candles AS (
    SELECT *, unnest(['3d', '1w', '1M']) AS bar_interval,
           unnest([time_bucket(INTERVAL 3 DAY, timestamp, TIMESTAMP '1970-01-01'), date_trunc('week', timestamp),
                   date_trunc('month', timestamp)]) AS bar_start,
           unnest([INTERVAL 3 DAY, INTERVAL 7 DAY, INTERVAL 1 MONTH]) AS length
    FROM (SELECT DISTINCT * FROM index_data)
)
SELECT index_name, exchange, bar_interval, bar_start, bar_start + length AS bar_end,
       arg_min(open, timestamp) AS open, max(high) AS high, min(low) AS low, arg_max(close, timestamp) AS close,
       count(*) AS candles
FROM candles GROUP BY ALL
