SELECT instrument_id, date_trunc('hour', timestamp) AS bar_start,
       arg_min(open, timestamp) AS open, max(high) AS high, min(low) AS low, arg_max(close, timestamp) AS close,
       coalesce(sum(volume) FILTER (volume > 0), 0) AS volume,
       sum(close * volume) FILTER (volume > 0 AND close > 0) / sum(volume) FILTER (volume > 0 AND close > 0)
           AS average_price,
       count(*) AS candles
FROM (SELECT DISTINCT * FROM market_data) GROUP BY ALL
