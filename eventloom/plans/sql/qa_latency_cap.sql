raw_lags AS (
    SELECT date_trunc('minute', ts_ingest) AS t_min, ns, source AS lane,
        epoch_ms(ts_ingest) - epoch_ms(ts_event) AS lag
    FROM parsed WHERE epoch_ms(ts_ingest) - epoch_ms(ts_event) >= 0
),
raw_hist AS (SELECT t_min, ns, lane, lag, count(*) AS c FROM raw_lags GROUP BY ALL),
raw_ranked AS (
    SELECT *,
        sum(c) OVER (PARTITION BY t_min, ns, lane ORDER BY lag ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS cum,
        sum(c) OVER (PARTITION BY t_min, ns, lane) AS n
    FROM raw_hist
),
uncapped AS (
    SELECT t_min, ns, lane, min(lag) FILTER (WHERE cum > n * 9500 // 10000) AS p95_ms
    FROM raw_ranked GROUP BY t_min, ns, lane
)
SELECT 'latency_cap' AS "check", lane AS subject, max(p95_ms)::DOUBLE AS observed,
    30000.0::DOUBLE AS threshold, max(p95_ms) < 30000 AS passed
FROM uncapped GROUP BY lane
