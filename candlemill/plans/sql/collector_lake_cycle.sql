-- uses: lake
SELECT exchange, lake.price_index, year(timestamp)::INTEGER AS p_year, lake.instrument_type, series, is_active,
       is_complete, count(*) AS candles, count(*) FILTER (is_new) AS added, max(timestamp) AS last_timestamp,
       arg_max_null(close, timestamp) AS last_close
FROM lake LEFT JOIN refreshed ON instrument_id = if(is_option, series, NULL)
GROUP BY ALL
