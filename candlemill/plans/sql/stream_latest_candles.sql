SELECT instrument_id, min(timestamp) AS min_timestamp, max(timestamp) AS max_timestamp,
       last(close ORDER BY timestamp) AS close, last(volume ORDER BY timestamp) AS volume,
       max(timestamp) FILTER (volume > 0 AND close IS NOT NULL) AS last_trade_time,
       arg_max(close, timestamp) FILTER (volume > 0) AS last_trade_close
FROM market_data GROUP BY ALL
