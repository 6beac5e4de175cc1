-- uses: landed_candles
SELECT DISTINCT ON (instrument_id, timestamp) instrument_id, timestamp, data_id,
       coalesce(i.price_index, lower(i.instrument_name[:3]) || '_usd') AS price_index, open, high, low, close, volume
FROM landed_candles JOIN instruments i USING (instrument_id) ANTI JOIN market_data USING (instrument_id, timestamp)
ORDER BY fetched_at, response_id, position
