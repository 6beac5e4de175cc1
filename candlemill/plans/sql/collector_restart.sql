-- uses: iteration
SELECT source, exchange, series, count(*) AS added_rows, count(DISTINCT timestamp) AS added,
       min(timestamp) AS first_added, max(timestamp) AS last_added
FROM added_candles GROUP BY ALL
