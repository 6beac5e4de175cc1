-- uses: landed_candles
SELECT response_id, position, data_id, instrument_id, instrument_name, timestamp, open, high, low, close, volume
FROM landed_candles
