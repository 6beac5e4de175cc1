WITH ends AS (
    SELECT index_name, exchange, year(timestamp) AS year, max(timestamp) AS latest FROM index_data GROUP BY ALL
),
years AS (
    SELECT index_name, exchange, min(year) AS first_year, unnest(generate_series(min(year), max(year) + 1)) AS year
    FROM ends GROUP BY index_name, exchange
)
SELECT DISTINCT ON (index_name, exchange) index_name, exchange, year::INTEGER AS resume_year,
       coalesce(latest, make_timestamp(year, 1, 1, 0, 0, 0)) AS resume_timestamp,
       (year - first_year)::INTEGER AS complete_years
FROM years LEFT JOIN ends USING (index_name, exchange, year)
WHERE latest IS NULL OR latest < make_timestamp(year, 12, 31, 23, 59, 0)
ORDER BY year
