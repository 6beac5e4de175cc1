-- uses: landed_bars
SELECT index_name, exchange, timestamp, data_id, replace(lower(index_name), 'usdt', '_usd') AS price_index,
       'index' AS instrument_type, year(timestamp)::INTEGER AS p_year, open, high, low, close,
       NULL::VARCHAR AS instrument_id, NULL::DOUBLE AS volume
FROM first_bars
