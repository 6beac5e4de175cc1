-- uses: landed_bars
SELECT response_id, position, data_id, index_name, exchange, bar_interval, timestamp, open, high, low, close
FROM landed_bars
