-- uses: landed_bars
WITH contents AS (
    SELECT response_id, count(*) AS timed, count(*) - count(open + high + low + close) AS incomplete,
           min(timestamp) AS first_timestamp, max(timestamp) AS last_timestamp,
           list(ms ORDER BY position) = list(DISTINCT ms ORDER BY ms) AS rising
    FROM landed_bars GROUP BY ALL
)
SELECT response_id, verdict,
       if(verdict = 'ok', json_array_length(body), NULL)::INTEGER AS entries,
       if(verdict = 'ok', coalesce(timed, 0), NULL)::INTEGER AS bars,
       if(verdict = 'ok', coalesce(incomplete, 0), NULL)::INTEGER AS incomplete_bars,
       first_timestamp, last_timestamp, if(verdict = 'ok', coalesce(rising, true), NULL) AS ordered
FROM index_pages LEFT JOIN contents USING (response_id)
