-- uses: iteration
lake AS (
    SELECT exchange, coalesce(i.price_index, m.price_index) AS price_index, m.instrument_type, instrument_id AS series,
           timestamp, close, false AS is_new, true AS is_option
    FROM (SELECT DISTINCT * FROM market_data) m LEFT JOIN instruments i USING (instrument_id)
    UNION ALL
    SELECT exchange, replace(lower(index_name), 'usdt', '_usd'), 'index', index_name, timestamp, close, is_new, false
    FROM (SELECT DISTINCT index_name, exchange, timestamp, close, false AS is_new FROM index_data
          UNION ALL SELECT index_name, exchange, timestamp, close, true FROM loaded_index)
    UNION ALL
    (SELECT DISTINCT ON (instrument_id, timestamp)
            'optvenue', coalesce(i.price_index, lower(i.instrument_name[:3]) || '_usd'), 'option', instrument_id,
            timestamp, close, true, true
     FROM landed_candles JOIN refreshed i USING (instrument_id)
     WHERE NOT is_complete AND is_active IS NOT NULL
       AND timestamp BETWEEN coalesce(mark + INTERVAL 1 MINUTE, creation_timestamp) AND expiration_timestamp
     ORDER BY fetched_at, response_id, position)
)
