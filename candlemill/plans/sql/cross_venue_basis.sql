-- uses: known_prices
WITH candles AS (
    SELECT DISTINCT *, replace(lower(index_name), 'usdt', '_usd') AS price_index,
           date_trunc('minute', timestamp) AS minute
    FROM index_data WHERE close > 0
),
partners AS (
    SELECT price_index, date_trunc('minute', ts) AS minute, arg_max(price, ts) AS price
    FROM positive_prices GROUP BY ALL
)
SELECT index_name, exchange, date_trunc('hour', timestamp) AS hour_start, count(*) AS candles, count(basis) AS pairs,
       avg(abs(basis)) AS mean_abs_basis, min(basis) AS min_basis, max(basis) AS max_basis
FROM (SELECT *, 10000 * (close / price - 1) AS basis FROM candles LEFT JOIN partners USING (price_index, minute))
GROUP BY ALL HAVING pairs > 0
