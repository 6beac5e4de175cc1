SELECT i.price_index, timestamp::DATE AS day,
       coalesce(sum(volume) FILTER (option_type = 'call'), 0) AS call_volume,
       coalesce(sum(volume) FILTER (option_type = 'put'), 0) AS put_volume,
       put_volume / nullif(call_volume, 0) AS put_call_ratio, count(DISTINCT instrument_id) AS instruments,
       sum(sum(volume)) OVER (PARTITION BY i.price_index ORDER BY day RANGE INTERVAL 6 DAY PRECEDING) AS week_volume
FROM (SELECT DISTINCT * FROM market_data) JOIN instruments i USING (instrument_id)
WHERE volume > 0 AND option_type IN ('call', 'put') AND i.price_index IS NOT NULL
GROUP BY i.price_index, day
