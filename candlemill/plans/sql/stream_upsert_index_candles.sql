-- uses: landed_bars
SELECT index_name, exchange, timestamp, data_id, open, high, low, close, response_id, fetched_at FROM last_bars
