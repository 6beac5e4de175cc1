log_entries AS (
    SELECT * FROM (
        SELECT log_file, line_no,
               try_cast(f[1] AS TIMESTAMP) AS log_timestamp, try_cast(f[2] AS TIMESTAMP) AS session_start,
               try_cast(f[4] AS TIMESTAMP) AS iteration_start, try_cast(f[5] AS TIMESTAMP) AS iteration_end,
               epoch(try_cast(replace(f[3], ',', '') AS INTERVAL)) AS running_seconds,
               epoch(try_cast(replace(f[6], ',', '') AS INTERVAL)) AS duration_seconds,
               try_cast(f[7] AS BIGINT) AS data_written, try_cast(f[8] AS BIGINT) AS data_failed,
               try_cast(try_cast(f[9] AS JSON) AS MAP(VARCHAR, DOUBLE[])) AS usage
        FROM (SELECT log_file, min(line_no) AS line_no, string_split(line, '|') AS f
              FROM run_log GROUP BY log_file, line)
        WHERE len(f) = 9
    )
    WHERE COLUMNS(*) IS NOT NULL
)
