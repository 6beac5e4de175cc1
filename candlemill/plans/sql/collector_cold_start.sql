-- uses: current_listings landed_candles landed_bars
WITH listed AS (
    SELECT * REPLACE (if(expiration_timestamp < DATE '2025-01-01', false, is_active) AS is_active)
    FROM current_listings
),
loaded AS (
    SELECT i.instrument_id, i.instrument_name, is_active, expiration_timestamp,
           count(DISTINCT timestamp) AS candles, min(timestamp) AS first_timestamp, max(timestamp) AS last_timestamp
    FROM listed i LEFT JOIN landed_candles c
      ON c.instrument_id = i.instrument_id AND is_active IS NOT NULL
     AND timestamp BETWEEN creation_timestamp AND expiration_timestamp
    GROUP BY ALL
)
SELECT 'option' AS source, 'optvenue' AS exchange, instrument_id AS series, is_active,
       instrument_name IN (SELECT instrument_name FROM loaded WHERE last_timestamp >= expiration_timestamp)
           AS is_complete,
       candles, first_timestamp, last_timestamp
FROM loaded
UNION ALL
SELECT 'index', exchange, index_name, NULL, NULL, count(*), min(timestamp), max(timestamp)
FROM first_bars WHERE timestamp < TIMESTAMP '2025-01-01 12:00:00' GROUP BY exchange, index_name
