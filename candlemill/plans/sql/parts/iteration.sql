-- uses: current_listings landed_candles loaded_index
refreshed AS (
    SELECT i.*, mark
    FROM (FROM instruments UNION ALL BY NAME (FROM current_listings ANTI JOIN instruments USING (instrument_id))) i
    LEFT JOIN (SELECT instrument_id, max(timestamp) AS mark FROM market_data GROUP BY ALL) USING (instrument_id)
),
flagged AS (
    SELECT * REPLACE (
        if(expiration_timestamp < DATE '2025-01-01', false, is_active) AS is_active,
        if(instrument_name IN (SELECT instrument_name FROM refreshed WHERE mark >= expiration_timestamp),
           true, is_complete) AS is_complete)
    FROM refreshed
),
added_candles AS (
    (SELECT DISTINCT ON (instrument_id, timestamp)
            'option' AS source, 'optvenue' AS exchange, instrument_id AS series, timestamp, close
     FROM landed_candles JOIN flagged USING (instrument_id)
     WHERE NOT is_complete AND is_active IS NOT NULL
       AND timestamp BETWEEN coalesce(mark + INTERVAL 1 MINUTE, creation_timestamp) AND expiration_timestamp
     ORDER BY fetched_at, response_id, position)
    UNION ALL
    SELECT 'index', exchange, index_name, timestamp, close FROM loaded_index
)
