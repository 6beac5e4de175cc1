-- uses: landed_bars
loaded_index AS (
    SELECT b.* FROM first_bars b
    LEFT JOIN (SELECT index_name, exchange, max(timestamp) AS mark FROM index_data GROUP BY ALL)
        USING (index_name, exchange)
    WHERE (mark IS NULL OR timestamp > mark) AND timestamp < TIMESTAMP '2025-01-01 12:00:00'
)
