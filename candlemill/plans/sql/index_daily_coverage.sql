-- uses: index_minutes
WITH days AS (
    SELECT index_name, exchange,
           unnest(generate_series(min(timestamp)::DATE, max(timestamp)::DATE, INTERVAL 1 DAY))::DATE AS day
    FROM index_data GROUP BY index_name, exchange
),
fenced AS (
    SELECT index_name, exchange, minute::DATE AS day, hour(minute) * 60 + minute(minute) AS place FROM index_minutes
    UNION ALL SELECT *, unnest([-1, 1440]) FROM days
),
repeats AS (
    SELECT index_name, exchange, timestamp::DATE AS day, count(*) - count(DISTINCT timestamp) AS copies
    FROM index_data GROUP BY ALL
)
SELECT index_name, exchange, day, (count(*) - 2)::INTEGER AS present_minutes,
       (1442 - count(*))::INTEGER AS missing_minutes, max(hole)::INTEGER AS longest_gap,
       coalesce(max(copies), 0) AS repeated_rows
FROM (SELECT *, place - lag(place) OVER (PARTITION BY index_name, exchange, day ORDER BY place) - 1 AS hole FROM fenced)
LEFT JOIN repeats USING (index_name, exchange, day)
GROUP BY ALL
