-- uses: candle_responses
WITH requests AS (
    SELECT *, count(*) FILTER (succeeded) OVER w AS successes, lead(fetched_at) OVER w AS next_at
    FROM (SELECT *, coalesce((body ->> 'status') IN ('ok', 'no_data'), false) AS succeeded FROM candle_responses)
    WHERE instrument_id IS NOT NULL
    WINDOW w AS (PARTITION BY instrument_id ORDER BY fetched_at, response_id)
)
SELECT first(response_id ORDER BY fetched_at, response_id) AS first_response_id, instrument_id,
       min(fetched_at) AS started_at, max(fetched_at) AS ended_at, count(*) AS failures,
       last(next_at ORDER BY fetched_at, response_id) AS recovered_at
FROM requests WHERE NOT succeeded GROUP BY instrument_id, successes
