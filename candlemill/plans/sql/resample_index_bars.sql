WITH candles AS (
    SELECT *, unnest(['3m', '5m', '15m', '30m', '1h', '2h', '4h', '6h', '8h', '12h', '1d']) AS bar_interval
    FROM (SELECT DISTINCT * FROM index_data)
)
SELECT index_name, exchange, bar_interval, time_bucket(bar_interval::INTERVAL, timestamp) AS bar_start,
       arg_min(open, timestamp) AS open, max(high) AS high, min(low) AS low, arg_max(close, timestamp) AS close,
       count(*) AS candles
FROM candles GROUP BY ALL
