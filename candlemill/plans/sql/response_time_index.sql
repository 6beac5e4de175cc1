-- uses: landed_candles landed_bars
WITH bounds AS (
    SELECT 'raw_candles' AS source, response_id, r.fetched_at, min(timestamp) AS first_time, max(timestamp) AS last_time
    FROM raw_candles r LEFT JOIN landed_candles USING (response_id) GROUP BY ALL
    UNION ALL
    SELECT 'raw_klines', response_id, r.fetched_at, min(timestamp), max(timestamp)
    FROM raw_klines r LEFT JOIN landed_bars USING (response_id) GROUP BY ALL
)
SELECT source, response_id, first_time, last_time, fetched_at::DATE AS fetch_day,
       coalesce(last_time, fetched_at)::DATE AS last_day,
       list_min(list_filter([0] || list_transform(range(9), lambda power: (8 ** power)::INTEGER),
                            lambda days: days >= coalesce(last_time::DATE - first_time::DATE, 0))) AS reach_days
FROM bounds
