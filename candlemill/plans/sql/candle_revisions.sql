-- uses: landed_candles
SELECT instrument_id, timestamp, count(*) AS deliveries,
       count(DISTINCT (open, high, low, close, volume)) AS versions,
       first(close ORDER BY fetched_at, response_id, position) AS first_close,
       first(volume ORDER BY fetched_at, response_id, position) AS first_volume,
       min(fetched_at) AS first_fetched_at,
       last(close ORDER BY fetched_at, response_id, position) AS last_close,
       last(volume ORDER BY fetched_at, response_id, position) AS last_volume,
       max(fetched_at) AS last_fetched_at
FROM landed_candles GROUP BY ALL HAVING versions > 1
