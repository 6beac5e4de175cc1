-- uses: landed_bars index_minutes
WITH gaps AS (
    SELECT index_name, exchange, minute + INTERVAL 1 MINUTE AS gap_start,
           lead(minute) OVER (PARTITION BY index_name, exchange ORDER BY minute) - INTERVAL 1 MINUTE AS gap_end
    FROM index_minutes QUALIFY gap_start <= gap_end
),
present AS (
    SELECT gaps.*, date_trunc('minute', timestamp) AS minute FROM gaps JOIN minute_bars USING (index_name, exchange)
    WHERE date_trunc('minute', timestamp) BETWEEN gap_start AND gap_end
    UNION
    SELECT *, gap_end + INTERVAL 1 MINUTE FROM gaps
)
SELECT index_name, exchange, gap_start, gap_end, date_diff('minute', gap_start, gap_end) + 1 AS missing_points,
       count(*) - 1 AS filled, count(*) FILTER (minute > coalesce(previous + INTERVAL 1 MINUTE, gap_start)) AS gaps_left
FROM (SELECT *, lag(minute) OVER (PARTITION BY index_name, exchange, gap_start ORDER BY minute) AS previous FROM present)
GROUP BY ALL
