-- uses: known_prices
WITH sides AS (
    SELECT DISTINCT ON (i.price_index, expiration_timestamp, strike, timestamp, option_type)
           i.price_index, expiration_timestamp, strike, timestamp, option_type, price AS spot,
           close * if(i.instrument_type = 'reversed', price, 1) AS premium
    FROM market_data JOIN instruments i USING (instrument_id)
    ASOF JOIN positive_prices p ON i.price_index = p.price_index AND timestamp >= ts
    WHERE i.instrument_type IN ('reversed', 'linear') AND strike > 0 AND volume > 0 AND close > 0
      AND timestamp < expiration_timestamp
    ORDER BY instrument_id DESC
)
SELECT price_index, expiration_timestamp, date_trunc('hour', timestamp) AS hour_start, count(*) AS pairs,
       median(strike + c.premium - p.premium) AS forward_price,
       median((strike + c.premium - p.premium) / c.spot) AS spot_ratio
FROM sides c JOIN sides p USING (price_index, expiration_timestamp, strike, timestamp)
WHERE c.option_type = 'call' AND p.option_type = 'put'
GROUP BY ALL
