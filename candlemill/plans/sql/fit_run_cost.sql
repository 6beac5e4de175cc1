-- uses: log_entries
SELECT log_file, session_start, count(*) AS iterations, regr_intercept(y, x) AS base_seconds,
       regr_slope(y, x) AS seconds_per_row, if(count(DISTINCT y) > 1, regr_r2(y, x), NULL) AS r_squared
FROM (SELECT *, data_written + data_failed AS x, duration_seconds AS y FROM log_entries)
WHERE y > 0 GROUP BY ALL HAVING iterations >= 5 AND count(DISTINCT x) > 1
