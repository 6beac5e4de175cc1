WITH candles AS (
    SELECT 'option' AS source, exchange, instrument_id AS series, timestamp, open, high, low, close,
           volume IS NULL OR volume < 0 AS bad_volume, i.instrument_name IS NULL AS is_unknown,
           timestamp > expiration_timestamp OR timestamp < date_trunc('minute', creation_timestamp) AS is_outside
    FROM market_data LEFT JOIN instruments i USING (instrument_id)
    UNION ALL
    SELECT 'index', exchange, index_name, timestamp, open, high, low, close, false, false, false FROM index_data
)
SELECT source, exchange, series, timestamp,
       list_sort(list_distinct([
           if(open + high + low + close IS NULL, 'null_price', NULL),
           if(open <= 0 OR high <= 0 OR low <= 0 OR close <= 0, 'nonpositive_price', NULL),
           if(high < open OR high < low OR high < close OR low > open OR low > close, 'bad_range', NULL),
           if(timestamp <> date_trunc('minute', timestamp), 'off_grid', NULL),
           if(bad_volume, 'bad_volume', NULL),
           if(is_unknown, 'unknown_instrument', NULL),
           if(is_outside, 'outside_life', NULL)])) AS rules,
       count(*) AS copies
FROM candles WHERE len(rules) > 0 GROUP BY ALL
