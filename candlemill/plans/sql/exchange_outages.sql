-- uses: index_minutes
WITH up AS (
    SELECT exchange, minute, list(index_name) AS names, lag(minute) OVER w AS previous,
           lag(list(index_name)) OVER w AS previous_names
    FROM index_minutes GROUP BY exchange, minute WINDOW w AS (PARTITION BY exchange ORDER BY minute)
)
SELECT exchange, previous + INTERVAL 1 MINUTE AS outage_start, minute - INTERVAL 1 MINUTE AS outage_end,
       date_diff('minute', previous, minute) - 1 AS minutes, len(previous_names) AS series_before,
       len(names) AS series_after, len(list_intersect(names, previous_names)) AS series_resumed
FROM up WHERE minutes > 0
