-- uses: index_minutes
WITH fenced AS (
    SELECT *, year(minute) AS year FROM index_minutes
    UNION SELECT index_name, exchange, date_trunc('year', minute) - INTERVAL 1 MINUTE, year(minute) FROM index_minutes
    UNION SELECT index_name, exchange, date_trunc('year', minute) + INTERVAL 1 YEAR, year(minute) FROM index_minutes
)
SELECT index_name, exchange, previous + INTERVAL 1 MINUTE AS gap_start, year::INTEGER AS year,
       CASE WHEN year(previous) < year THEN 'head' WHEN year(minute) > year THEN 'tail' ELSE 'interior' END AS kind,
       minute - INTERVAL 1 MINUTE AS gap_end, date_diff('minute', previous, minute) - 1 AS missing_points
FROM (SELECT *, lag(minute) OVER (PARTITION BY index_name, exchange, year ORDER BY minute) AS previous FROM fenced)
WHERE missing_points > 0
