-- uses: log_entries
SELECT log_file, line_no, session_start, row_number() OVER w AS iteration, duration_seconds,
       coalesce(list_sum([cost[1] FOR cost IN map_values(usage)]), 0) AS memory_mib,
       sum(duration_seconds) OVER w AS total_seconds, (sum(data_written) OVER w)::BIGINT AS total_written,
       (sum(data_failed) OVER w)::BIGINT AS total_failed, total_seconds / 60 / iteration AS average_minutes,
       60 * data_written / nullif(duration_seconds, 0) AS rows_per_minute,
       60 * total_written / nullif(total_seconds, 0) AS session_rows_per_minute
FROM log_entries WINDOW w AS (PARTITION BY log_file, session_start ORDER BY iteration_start, line_no)
