index_pages AS (
    SELECT *,
           CASE WHEN index_name IS NULL OR exchange IS NULL THEN 'no_series'
                WHEN coalesce(bar_interval, '') NOT IN ('1s', '1m', '3m', '5m', '15m', '30m', '1h', '2h', '4h',
                                                        '6h', '8h', '12h', '1d', '3d', '1w', '1M')
                    THEN 'bad_interval'
                WHEN json_type(body) IS DISTINCT FROM 'ARRAY'
                     OR NOT list_has_all(['ARRAY'], json_type(body, '$[*]')) THEN 'unreadable'
                WHEN json_array_length(body) = 0 THEN 'empty'
                ELSE 'ok' END AS verdict
    FROM (SELECT DISTINCT *, try_cast(payload AS JSON) AS body FROM raw_klines)
),
landed_bars AS (
    SELECT response_id, position, fetched_at, index_name, exchange, bar_interval,
           try_cast(entry ->> 0 AS BIGINT) AS ms,
           epoch_ms(ms) AS timestamp,
           exchange || '-' || index_name || '-' || ms AS data_id,
           try_cast(entry ->> 1 AS DOUBLE) AS open,
           try_cast(entry ->> 2 AS DOUBLE) AS high,
           try_cast(entry ->> 3 AS DOUBLE) AS low,
           try_cast(entry ->> 4 AS DOUBLE) AS close
    FROM (
        SELECT * EXCLUDE (body, payload), unnest(body -> '$[*]') AS entry,
               generate_subscripts(body ->> '$[*]', 1)::INTEGER AS position
        FROM index_pages WHERE verdict = 'ok'
    )
    WHERE ms IS NOT NULL
),
minute_bars AS (
    SELECT * FROM landed_bars WHERE bar_interval = '1m'
),
first_bars AS (
    SELECT DISTINCT ON (index_name, exchange, timestamp) * FROM minute_bars
    ORDER BY fetched_at, response_id, position
),
last_bars AS (
    SELECT DISTINCT ON (index_name, exchange, timestamp) * FROM minute_bars
    ORDER BY fetched_at DESC, response_id DESC, position DESC
)
