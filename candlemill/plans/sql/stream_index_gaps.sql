-- uses: index_minutes
SELECT index_name, exchange, previous + INTERVAL 1 MINUTE AS gap_start, minute - INTERVAL 1 MINUTE AS gap_end,
       date_diff('minute', previous, minute) - 1 AS missing_points
FROM (SELECT *, lag(minute) OVER (PARTITION BY index_name, exchange ORDER BY minute) AS previous FROM index_minutes)
WHERE missing_points > 0
