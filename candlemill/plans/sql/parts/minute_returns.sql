positive_closes AS (
    SELECT DISTINCT index_name, exchange, timestamp, close FROM index_data WHERE close > 0
),
minute_returns AS (
    SELECT a.index_name, a.exchange, a.timestamp, ln(a.close / b.close) AS change
    FROM positive_closes a JOIN positive_closes b
      ON a.index_name = b.index_name AND a.exchange = b.exchange AND a.timestamp = b.timestamp + INTERVAL 1 MINUTE
)
