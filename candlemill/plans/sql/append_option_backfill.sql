-- uses: landed_candles
WITH offers AS (
    SELECT *, row_number() OVER (PARTITION BY instrument_id, timestamp
                                 ORDER BY fetched_at, response_id, position) = 1 AS is_first,
           EXISTS (FROM market_data m WHERE m.instrument_id = c.instrument_id AND m.timestamp = c.timestamp) AS is_old
    FROM landed_candles c
)
SELECT instrument_id, count(*) AS offered, count(*) FILTER (is_first AND NOT is_old) AS written,
       count(*) FILTER (is_old) AS failed_stored, count(*) FILTER (NOT is_first AND NOT is_old) AS failed_repeated,
       coalesce(sum(volume) FILTER (is_first AND NOT is_old), 0) AS written_volume
FROM offers GROUP BY ALL
