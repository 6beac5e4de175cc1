-- uses: listed_records
WITH latest AS (
    SELECT DISTINCT ON (instrument_id) * FROM listed_records WHERE requested_kind = 'option'
    ORDER BY fetched_at DESC, response_id DESC, position DESC
)
SELECT unnest(terms), not_found, if(i.instrument_name IS NULL, false, i.is_complete) AS is_complete,
       fetched_at AS listed_at
FROM latest LEFT JOIN instruments i USING (instrument_id)
UNION ALL BY NAME
SELECT * FROM instruments ANTI JOIN latest USING (instrument_id)
