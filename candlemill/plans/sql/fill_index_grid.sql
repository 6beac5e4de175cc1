WITH present AS (
    SELECT DISTINCT ON (index_name, exchange, minute) *, date_trunc('minute', timestamp) AS minute
    FROM index_data WHERE close IS NOT NULL ORDER BY timestamp DESC
),
spaced AS (
    SELECT *, date_diff('minute', minute, lead(minute) OVER (PARTITION BY index_name, exchange ORDER BY minute)) AS step
    FROM present
)
SELECT index_name, exchange, minute + to_minutes(age) AS minute_start, if(age = 0, open, close) AS open,
       if(age = 0, high, close) AS high, if(age = 0, low, close) AS low, close, age > 0 AS filled,
       age::INTEGER AS age_minutes
FROM (SELECT *, unnest(range(if(step <= 61, step, 1))) AS age FROM spaced)
