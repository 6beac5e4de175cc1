-- uses: current_listings
WITH requests AS (
    SELECT currency, count(*) AS responses, count(*) FILTER (shape IS DISTINCT FROM 'ARRAY') AS failed,
           max(fetched_at) FILTER (shape = 'ARRAY') AS last_listed_at
    FROM (SELECT DISTINCT *, json_type(try_cast(payload AS JSON), '$.result') AS shape FROM raw_instruments)
    WHERE kind = 'option' GROUP BY ALL
),
options AS (SELECT DISTINCT currency, instrument_id FROM listed_records WHERE requested_kind = 'option')
SELECT r.*, (SELECT count(*) FROM options o WHERE o.currency = r.currency) AS listed,
       (SELECT count(*) FROM options o ANTI JOIN instruments USING (instrument_id) WHERE o.currency = r.currency)
           AS not_stored,
       EXISTS (FROM current_currencies c WHERE c.currency = r.currency) AS is_current
FROM requests r
