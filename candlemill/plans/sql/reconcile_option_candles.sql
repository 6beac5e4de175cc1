-- uses: landed_candles
WITH landed AS (
    SELECT DISTINCT ON (instrument_id, timestamp) instrument_id, timestamp, [open, high, low, close, volume] AS a
    FROM landed_candles ORDER BY fetched_at DESC, response_id DESC, position DESC
),
kept AS (SELECT DISTINCT instrument_id, timestamp, [open, high, low, close, volume] AS b FROM market_data)
SELECT instrument_id, count(*) FILTER (a IS NULL) AS only_stored,
       count(*) FILTER (a IS NOT DISTINCT FROM b) AS same,
       count(*) FILTER (a IS NOT NULL AND b IS NOT NULL AND a IS DISTINCT FROM b) AS different,
       count(*) FILTER (b IS NULL AND timestamp < mark) AS missed,
       count(*) FILTER (b IS NULL AND (mark IS NULL OR timestamp > mark)) AS pending
FROM (SELECT *, max(timestamp) FILTER (b IS NOT NULL) OVER (PARTITION BY instrument_id) AS mark
      FROM landed FULL JOIN kept USING (instrument_id, timestamp))
GROUP BY ALL
