-- uses: candle_responses
SELECT instrument_id, if(day IS NULL, is_active, false) AS is_active, coalesce(day, not_found) AS not_found,
       coalesce(times, 0) AS refusals
FROM instruments LEFT JOIN (
    SELECT instrument_name, count(*) AS times, max(fetched_at)::DATE::TIMESTAMP AS day FROM candle_responses
    WHERE (body ->> '$.error.data.reason') = 'instrument not found' GROUP BY ALL
) USING (instrument_name)
