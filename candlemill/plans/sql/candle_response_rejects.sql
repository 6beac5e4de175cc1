-- uses: candle_responses
SELECT response_id, instrument_id, fetched_at,
       CASE WHEN instrument_id IS NULL THEN 'no_instrument'
            WHEN body IS NULL THEN 'unreadable'
            WHEN json_type(body, '$.error') = 'OBJECT' AND status IS DISTINCT FROM 'ok' THEN 'error'
            WHEN status = 'no_data' THEN 'no_data'
            WHEN status IS DISTINCT FROM 'ok' THEN 'bad_status'
            WHEN NOT is_aligned THEN 'ragged' END AS reason,
       CASE reason WHEN 'error' THEN body ->> '$.error.data.reason' WHEN 'bad_status' THEN status END AS detail
FROM (SELECT *, body ->> 'status' AS status, response_id IN (FROM aligned_responses) AS is_aligned
      FROM candle_responses)
WHERE reason IS NOT NULL
