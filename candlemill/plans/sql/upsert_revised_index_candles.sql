-- uses: landed_bars
SELECT index_name, exchange, timestamp, if(s.data_id IS NULL, 'insert', 'update') AS action,
       b.open, b.high, b.low, b.close, s.close AS old_close
FROM last_bars b LEFT JOIN (SELECT DISTINCT * FROM index_data) s USING (index_name, exchange, timestamp)
WHERE s.data_id IS NULL OR [b.open, b.high, b.low, b.close] IS DISTINCT FROM [s.open, s.high, s.low, s.close]
