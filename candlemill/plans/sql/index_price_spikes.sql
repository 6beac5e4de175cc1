SELECT index_name, exchange, timestamp, close, median(close) FILTER (close > 0) OVER w AS median_close,
       close / median_close - 1 AS deviation, count(*) FILTER (close > 0) OVER w AS history_candles
FROM (SELECT DISTINCT * FROM index_data WHERE close IS NOT NULL)
WINDOW w AS (PARTITION BY index_name, exchange ORDER BY timestamp
             RANGE BETWEEN INTERVAL 30 MINUTE PRECEDING AND INTERVAL 1 MICROSECOND PRECEDING)
QUALIFY history_candles >= 10 AND abs(deviation) > 0.02
