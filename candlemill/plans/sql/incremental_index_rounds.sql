-- uses: landed_bars
WITH cutoffs AS (
    SELECT unnest(generate_series(TIMESTAMP '2024-12-31 12:00:00', TIMESTAMP '2025-01-01 12:00:00',
                                  INTERVAL 6 HOUR)) AS round_end
),
taken AS (
    SELECT DISTINCT index_name, exchange, timestamp, round_end
    FROM minute_bars ASOF JOIN cutoffs ON fetched_at <= round_end
),
marked AS (
    SELECT *, max(timestamp) OVER (w RANGE BETWEEN UNBOUNDED PRECEDING AND INTERVAL 1 HOUR PRECEDING) AS old_mark,
           max(timestamp) OVER w AS mark
    FROM (FROM taken UNION ALL SELECT index_name, exchange, timestamp, TIMESTAMP '1970-01-01' FROM index_data)
    WINDOW w AS (PARTITION BY index_name, exchange ORDER BY round_end)
),
dated AS (
    SELECT *, min(round_end) FILTER (old_mark IS NULL OR timestamp > old_mark)
                  OVER (PARTITION BY index_name, exchange, timestamp) AS stored_at
    FROM marked
)
SELECT index_name, exchange, round_end, count(*) FILTER (stored_at = round_end) AS written,
       count(*) FILTER (stored_at < round_end) AS known, count(*) FILTER (stored_at IS NULL) AS shut_out, mark
FROM dated SEMI JOIN cutoffs USING (round_end) GROUP BY ALL
