-- uses: lake
WITH phases AS (
    SELECT 'before' AS phase, lake.*, is_active AND NOT is_complete AS is_open
    FROM lake LEFT JOIN instruments ON instrument_id = if(is_option, series, NULL) WHERE NOT is_new
    UNION ALL
    SELECT 'after', lake.*, is_active AND NOT is_complete
    FROM lake LEFT JOIN refreshed ON instrument_id = if(is_option, series, NULL)
)
SELECT phase, exchange, price_index, year(timestamp)::INTEGER AS p_year, instrument_type, count(*) AS candles,
       count(DISTINCT series) FILTER (is_option) AS options, count(DISTINCT series) FILTER (is_open) AS open_options,
       max(timestamp) AS last_timestamp
FROM phases GROUP BY ALL
