-- uses: iteration
WITH totals AS (
    SELECT source, exchange, series, count(DISTINCT timestamp) AS candles, count(is_new) AS added,
           max(timestamp) AS last_timestamp, arg_max_null(close, timestamp) AS last_close
    FROM (SELECT *, true AS is_new FROM added_candles
          UNION ALL SELECT 'option', 'optvenue', instrument_id, timestamp, close, NULL FROM market_data
          UNION ALL SELECT 'index', exchange, index_name, timestamp, close, NULL FROM index_data)
    GROUP BY ALL
)
SELECT 'option' AS source, 'optvenue' AS exchange, instrument_id AS series, is_active, is_complete,
       coalesce(candles, 0) AS candles, coalesce(added, 0) AS added, last_timestamp, last_close
FROM flagged LEFT JOIN totals ON totals.source = 'option' AND totals.series = instrument_id
UNION ALL BY NAME
SELECT * FROM totals WHERE source = 'index'
