SELECT instrument_id, instrument_name, is_active, mark IS NULL AS cold_start,
       epoch_ms(date_trunc('second', coalesce(mark + INTERVAL 1 MINUTE, creation_timestamp))) AS start_ms,
       epoch_ms(date_trunc('second', expiration_timestamp)) AS end_ms,
       coalesce(start_ms <= end_ms, false) AS needed
FROM instruments
LEFT JOIN (SELECT instrument_id, max(timestamp) AS mark FROM market_data GROUP BY ALL) USING (instrument_id)
WHERE NOT is_complete AND is_active IS NOT NULL
