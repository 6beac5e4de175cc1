-- uses: landed_bars
WITH all_candles AS (
    SELECT DISTINCT *, false AS is_new FROM index_data
    UNION ALL BY NAME
    SELECT *, true AS is_new FROM first_bars ANTI JOIN index_data USING (index_name, exchange, timestamp)
)
SELECT index_name, exchange, date_trunc('hour', timestamp) AS bar_start,
       if(bool_and(is_new), 'insert', 'update') AS action,
       arg_min(open, timestamp) AS open, max(high) AS high, min(low) AS low, arg_max(close, timestamp) AS close,
       count(*) AS candles, count(*) FILTER (is_new) AS added
FROM all_candles GROUP BY ALL HAVING added > 0
