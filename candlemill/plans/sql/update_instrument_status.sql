WITH finished AS (
    SELECT i.instrument_name FROM instruments i JOIN market_data USING (instrument_id)
    WHERE timestamp >= expiration_timestamp
)
SELECT instrument_id, instrument_name, active AS is_active, complete AS is_complete,
       active IS DISTINCT FROM i.is_active OR complete IS DISTINCT FROM i.is_complete AS changed
FROM (SELECT *, if(expiration_timestamp < DATE '2025-01-01', false, is_active) AS active,
             if(instrument_name IN (FROM finished), true, is_complete) AS complete
      FROM instruments) i
