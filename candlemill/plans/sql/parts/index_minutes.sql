index_minutes AS (
    SELECT DISTINCT index_name, exchange, date_trunc('minute', timestamp) AS minute FROM index_data
)
