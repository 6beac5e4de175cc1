WITH steps AS (
    SELECT instrument_id, timestamp,
           date_diff('minute', lag(timestamp) OVER (PARTITION BY instrument_id ORDER BY timestamp), timestamp) AS step
    FROM market_data
)
SELECT instrument_id, min(timestamp) AS min_timestamp, max(timestamp) AS max_timestamp,
       count(DISTINCT date_trunc('minute', timestamp)) AS minutes, count(*) FILTER (step > 1) AS gaps,
       greatest(max(step) - 1, 0) AS longest_gap,
       coalesce(max(timestamp) >= expiration_timestamp, false) AS reaches_expiry,
       coalesce(is_complete, false) AND NOT reaches_expiry AS flag_wrong
FROM instruments LEFT JOIN steps USING (instrument_id)
GROUP BY instrument_id, expiration_timestamp, is_complete
