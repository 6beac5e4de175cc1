WITH closes AS (
    SELECT exchange, index_name, date_trunc('hour', timestamp) AS hour, arg_max(close, timestamp) AS close
    FROM index_data WHERE close > 0 GROUP BY ALL
),
changes AS (
    SELECT a.exchange, a.index_name, a.hour, ln(a.close / b.close) AS change
    FROM closes a JOIN closes b
      ON a.exchange = b.exchange AND a.index_name = b.index_name AND a.hour = b.hour + INTERVAL 1 HOUR
),
pairs AS (
    SELECT exchange, a.index_name, b.index_name AS peer_name, count(*) AS hours,
           corr(a.change, b.change) AS correlation
    FROM changes a JOIN changes b USING (exchange, hour) WHERE a.index_name <> b.index_name
    GROUP BY ALL HAVING hours >= 4 AND min(a.change) < max(a.change) AND min(b.change) < max(b.change)
)
SELECT exchange, index_name,
       (row_number() OVER (PARTITION BY exchange, index_name ORDER BY round(correlation, 9) DESC, peer_name))::INTEGER
           AS place,
       peer_name, hours, correlation
FROM pairs QUALIFY place <= 3
