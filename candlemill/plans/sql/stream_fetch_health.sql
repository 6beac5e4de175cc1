-- uses: candle_responses
SELECT time_bucket(INTERVAL 15 MINUTE, fetched_at) - to_minutes(back) AS window_start, count(*) AS responses,
       count(*) FILTER (status = 'ok') AS ok, count(*) FILTER (status = 'no_data') AS no_data,
       responses - ok - no_data AS failed, responses >= 5 AND failed * 5 > responses AS alert
FROM (SELECT fetched_at, body ->> 'status' AS status, unnest([0, 15, 30, 45]) AS back FROM candle_responses)
GROUP BY window_start
