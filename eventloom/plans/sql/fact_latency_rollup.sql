hour_hist AS (
    SELECT date_trunc('hour', t_min) AS t, ns, lane, lag, sum(c) AS c FROM lag_hist GROUP BY ALL
),
hour_ranked AS (
    SELECT *,
        sum(c) OVER (PARTITION BY t, ns, lane ORDER BY lag ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS cum,
        sum(c) OVER (PARTITION BY t, ns, lane) AS n
    FROM hour_hist
)
SELECT t, ns, lane, any_value(n)::BIGINT AS n,
    min(lag) FILTER (WHERE cum > n * 5000 // 10000)::BIGINT AS p50_ms,
    min(lag) FILTER (WHERE cum > n * 9500 // 10000)::BIGINT AS p95_ms,
    min(lag) FILTER (WHERE cum > n * 9900 // 10000)::BIGINT AS p99_ms
FROM hour_ranked GROUP BY t, ns, lane
