-- uses: landed_bars
WITH RECURSIVE spans AS (
    SELECT index_name, exchange, response_id, min(timestamp) AS begins, max(timestamp) AS ends
    FROM minute_bars GROUP BY ALL
),
walk AS (
    SELECT index_name, exchange, coalesce(max(mark), min(begins)) AS reached, max(ends) AS landed_until
    FROM spans LEFT JOIN (SELECT index_name, exchange, max(timestamp) AS mark FROM index_data GROUP BY ALL)
        USING (index_name, exchange)
    GROUP BY ALL
    UNION ALL
    SELECT index_name, exchange, max(ends), landed_until FROM walk JOIN spans USING (index_name, exchange)
    WHERE begins <= reached + INTERVAL 1 MINUTE AND ends > reached GROUP BY ALL
)
SELECT index_name, exchange, min(reached) AS start_mark, max(reached) AS safe_mark, count(*) - 1 AS moves,
       landed_until
FROM walk GROUP BY ALL
