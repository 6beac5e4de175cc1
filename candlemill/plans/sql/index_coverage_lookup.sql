WITH asked AS (
    SELECT request_id, index_name, exchange, ts, date_trunc('year', ts)::TIMESTAMP AS new_year
    FROM price_requests JOIN (SELECT DISTINCT index_name, exchange FROM index_data)
        ON price_index = replace(lower(index_name), 'usdt', '_usd')
    WHERE ts IS NOT NULL
),
known AS (
    SELECT * FROM asked JOIN index_data USING (index_name, exchange) WHERE timestamp <= ts
),
-- The present minutes, between one just before the year and one just after the moment.
posts AS (
    SELECT request_id, index_name, exchange, date_trunc('minute', timestamp) AS minute
    FROM known WHERE timestamp >= new_year
    UNION
    SELECT request_id, index_name, exchange,
           unnest([new_year - INTERVAL 1 MINUTE, date_trunc('minute', ts) + INTERVAL 1 MINUTE])
    FROM asked
),
missing AS (
    SELECT request_id, index_name, exchange, sum(absent)::BIGINT AS missing_points, count(*) FILTER (absent > 0) AS gaps
    FROM (SELECT *, date_diff('minute', lag(minute) OVER series, minute) - 1 AS absent FROM posts
          WINDOW series AS (PARTITION BY request_id, index_name, exchange ORDER BY minute))
    GROUP BY ALL
)
SELECT request_id, index_name, exchange, year(ts)::INTEGER AS year, last_timestamp,
       date_sub('minute', last_timestamp, ts) AS lag_minutes, missing_points, gaps
FROM asked JOIN missing USING (request_id, index_name, exchange)
LEFT JOIN (SELECT request_id, index_name, exchange, max(timestamp) AS last_timestamp FROM known GROUP BY ALL)
    USING (request_id, index_name, exchange)
