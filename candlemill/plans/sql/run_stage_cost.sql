-- uses: log_entries
SELECT day, stage, count(*) AS iterations, sum(cost[2]) AS total_seconds, min(cost[2]) AS min_seconds,
       avg(cost[2]) AS mean_seconds, max(cost[2]) AS max_seconds, avg(cost[1]) AS mean_mib, max(cost[1]) AS max_mib,
       sum(cost[2]) / nullif(sum(sum(cost[2])) OVER (PARTITION BY day), 0) AS time_share
FROM (SELECT iteration_start::DATE AS day, unnest(map_keys(usage)) AS stage, unnest(map_values(usage)) AS cost
      FROM log_entries)
GROUP BY day, stage
