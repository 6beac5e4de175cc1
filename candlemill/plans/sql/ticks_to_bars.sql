SELECT price_index, bar_interval, time_bucket(bar_interval::INTERVAL, ts) AS bar_start,
       first(price ORDER BY ts, tick_id) AS open, max(price) AS high, min(price) AS low,
       last(price ORDER BY ts, tick_id) AS close, count(DISTINCT tick_id) AS ticks
FROM (SELECT *, unnest(['1s', '1m']) AS bar_interval FROM index_prices WHERE price IS NOT NULL)
GROUP BY ALL
