WITH volumes AS (
    SELECT i.price_index, timestamp::DATE AS day, instrument_id, i.instrument_name, round(sum(volume), 6) AS volume
    FROM (SELECT DISTINCT * FROM market_data WHERE volume > 0) JOIN instruments i USING (instrument_id)
    WHERE i.price_index IS NOT NULL GROUP BY ALL
)
SELECT price_index, day, (row_number() OVER (w ORDER BY volume DESC, instrument_id))::INTEGER AS place,
       instrument_id, instrument_name, volume, volume / sum(volume) OVER w AS volume_share
FROM volumes WINDOW w AS (PARTITION BY price_index, day) QUALIFY place <= 5
