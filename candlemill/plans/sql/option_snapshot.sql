-- uses: known_prices
SELECT instrument_id, i.instrument_name, strike, expiration_timestamp,
       (SELECT arg_max(published, ts) / 100 FROM known_volatility v WHERE v.base_currency = i.base_currency)
           AS implied_volatility,
       option_type, i.price_index AS underlying_market, p.price AS underlying_price,
       open, high, low, close, volume, timestamp, epoch(expiration_timestamp - timestamp) / 3600 AS maturity
FROM instruments i
JOIN (SELECT DISTINCT ON (instrument_id) * FROM market_data ORDER BY timestamp DESC) USING (instrument_id)
ASOF LEFT JOIN known_prices p ON i.price_index = p.price_index AND timestamp >= p.ts
