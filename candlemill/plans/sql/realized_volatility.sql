-- uses: minute_returns known_prices
WITH days AS (
    SELECT index_name, exchange, timestamp::DATE AS day, count(*) AS return_count,
           100 * sqrt(525600 * avg(change * change)) AS realized
    FROM minute_returns GROUP BY ALL HAVING return_count >= 30
)
SELECT days.*, published
FROM days LEFT JOIN (
    SELECT base_currency || 'USDT' AS index_name, ts::DATE AS day, arg_max(published, ts) AS published
    FROM known_volatility GROUP BY ALL
) USING (index_name, day)
