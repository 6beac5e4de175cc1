WITH hours AS (
    SELECT index_name, exchange, date_trunc('hour', timestamp) AS hour_start, ln(ln(max(high) / min(low))) AS y
    FROM index_data WHERE low > 0 AND high > low GROUP BY ALL HAVING count(DISTINCT timestamp) >= 30
),
examples AS (
    FROM hours
    JOIN (SELECT index_name, exchange, hour_start + INTERVAL 1 HOUR AS hour_start, y AS a FROM hours)
        USING (index_name, exchange, hour_start)
    JOIN (SELECT index_name, exchange, hour_start + INTERVAL 2 HOUR AS hour_start, y AS b FROM hours)
        USING (index_name, exchange, hour_start)
),
-- Take out of b what a explains; the two slopes can then be fitted one at a time.
rests AS (
    SELECT *, b - a * regr_slope(b, a) FILTER (is_past) OVER () AS rest
    FROM (SELECT *, hour_start < DATE '2025-01-01' AS is_past FROM examples)
)
SELECT index_name, exchange, hour_start, y AS actual,
       avg(y) FILTER (is_past) OVER ()
           + regr_slope(y, a) FILTER (is_past) OVER () * (a - avg(a) FILTER (is_past) OVER ())
           + regr_slope(y, rest) FILTER (is_past) OVER () * (rest - avg(rest) FILTER (is_past) OVER ()) AS predicted,
       count(*) FILTER (is_past) OVER () AS training_rows
FROM rests QUALIFY NOT is_past
