SELECT i.price_index, expiration_timestamp, strike, timestamp::DATE AS day,
       arg_max(close, (timestamp, instrument_id)) FILTER (option_type = 'call') AS call_close,
       max(timestamp) FILTER (option_type = 'call' AND close IS NOT NULL) AS call_time,
       coalesce(sum(volume) FILTER (option_type = 'call' AND volume > 0), 0) AS call_volume,
       arg_max(close, (timestamp, instrument_id)) FILTER (option_type = 'put') AS put_close,
       max(timestamp) FILTER (option_type = 'put' AND close IS NOT NULL) AS put_time,
       coalesce(sum(volume) FILTER (option_type = 'put' AND volume > 0), 0) AS put_volume
FROM (SELECT DISTINCT * FROM market_data) JOIN instruments i USING (instrument_id)
WHERE option_type IN ('call', 'put') AND i.price_index IS NOT NULL AND expiration_timestamp IS NOT NULL
  AND strike IS NOT NULL
GROUP BY ALL
