SELECT price_index, date_trunc('minute', ts) AS bar_start, first(price ORDER BY ts, tick_id) AS open,
       max(price) AS high, min(price) AS low, last(price ORDER BY ts, tick_id) AS close,
       count(DISTINCT tick_id) AS ticks
FROM index_prices WHERE price IS NOT NULL AND received_at <= ts + INTERVAL 10 MINUTE GROUP BY ALL
