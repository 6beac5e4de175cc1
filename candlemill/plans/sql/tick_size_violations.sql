WITH trades AS (
    SELECT DISTINCT instrument_id, timestamp, close,
           coalesce((SELECT step.tick_size FROM unnest(tick_size_steps) AS steps(step)
                     WHERE step.above_price < close AND step.tick_size IS NOT NULL
                     ORDER BY step.above_price DESC, step.tick_size DESC LIMIT 1), tick_size) AS effective_tick
    FROM market_data JOIN instruments USING (instrument_id) WHERE volume > 0 AND close > 0
)
FROM trades WHERE effective_tick > 0 AND abs(close / effective_tick - round(close / effective_tick)) > 0.001
