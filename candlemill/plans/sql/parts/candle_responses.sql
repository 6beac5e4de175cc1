candle_responses AS (
    SELECT *, CASE WHEN json_type(try_cast(payload AS JSON)) = 'OBJECT' THEN try_cast(payload AS JSON) END AS body
    FROM (SELECT DISTINCT * FROM raw_candles)
),
aligned_responses AS (
    SELECT response_id
    FROM candle_responses, unnest(['ticks', 'open', 'high', 'low', 'close', 'volume']) AS arrays(name)
    WHERE json_type(body -> name) = 'ARRAY'
    GROUP BY response_id
    HAVING count(*) = 6 AND count(DISTINCT json_array_length(body -> name)) = 1
)
