-- uses: candle_responses
landed_candles AS (
    SELECT *, epoch_ms(ms) AS timestamp, instrument_id || '-' || ms || '.0' AS data_id
    FROM (
        SELECT response_id, fetched_at, instrument_id, instrument_name,
               generate_subscripts(body ->> '$.ticks[*]', 1)::INTEGER AS position,
               try_cast(unnest(body ->> '$.ticks[*]') AS BIGINT) AS ms,
               try_cast(unnest(body ->> '$.open[*]') AS DOUBLE) AS open,
               try_cast(unnest(body ->> '$.high[*]') AS DOUBLE) AS high,
               try_cast(unnest(body ->> '$.low[*]') AS DOUBLE) AS low,
               try_cast(unnest(body ->> '$.close[*]') AS DOUBLE) AS close,
               try_cast(unnest(body ->> '$.volume[*]') AS DOUBLE) AS volume
        FROM candle_responses SEMI JOIN aligned_responses USING (response_id)
        WHERE instrument_id IS NOT NULL AND (body ->> 'status') = 'ok'
    )
    WHERE ms IS NOT NULL
)
