known_prices AS (
    SELECT price_index, ts, arg_max(price, tick_id) AS price FROM index_prices WHERE price IS NOT NULL GROUP BY ALL
),
positive_prices AS (
    SELECT price_index, ts, arg_max(price, tick_id) AS price FROM index_prices WHERE price > 0 GROUP BY ALL
),
known_volatility AS (
    SELECT base_currency, ts, arg_max(volatility, point_id) AS published
    FROM volatility_history WHERE volatility IS NOT NULL GROUP BY ALL
)
