SELECT instrument_id, i.instrument_name, is_active, creation_timestamp, expiration_timestamp,
       max(timestamp) AS max_timestamp,
       row_number() OVER (ORDER BY expiration_timestamp DESC NULLS FIRST, instrument_id) AS position
FROM instruments i JOIN market_data USING (instrument_id)
WHERE is_active AND NOT is_complete
GROUP BY 1, 2, 3, 4, 5
