SELECT *, year = max(year) OVER (PARTITION BY index_name, exchange) AS is_mark,
       if(is_mark, floor(epoch(TIMESTAMP '2025-01-01 12:00:00' - last_timestamp) / 60), NULL)::BIGINT AS lag_minutes
FROM (SELECT index_name, exchange, year(timestamp)::INTEGER AS year, min(timestamp) AS first_timestamp,
             max(timestamp) AS last_timestamp
      FROM index_data GROUP BY ALL)
