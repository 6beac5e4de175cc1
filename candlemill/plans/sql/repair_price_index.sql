WITH refiled AS (
    SELECT instrument_id, m.price_index AS old_price_index, coalesce(i.price_index, m.price_index) AS new_price_index,
           year(timestamp)::INTEGER AS year
    FROM market_data m LEFT JOIN instruments i USING (instrument_id)
)
SELECT old_price_index, new_price_index, year, count(*) AS moved_rows, count(DISTINCT instrument_id) AS instruments,
       (SELECT count(*) FROM refiled b WHERE b.new_price_index = a.old_price_index AND b.year = a.year) AS rows_left
FROM refiled a WHERE old_price_index <> new_price_index GROUP BY 1, 2, 3
