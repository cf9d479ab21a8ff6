hourly AS (
    SELECT ns, date_trunc('hour', t_min) AS t, sum(c) AS volume FROM counts GROUP BY ALL
),
span AS (SELECT ns, min(t) AS lo, max(t) AS hi FROM hourly GROUP BY ns),
spine AS (SELECT ns, unnest(generate_series(lo, hi, INTERVAL 1 HOUR)) AS t FROM span),
filled AS (
    SELECT s.ns, s.t, coalesce(h.volume, 0)::BIGINT AS volume FROM spine s LEFT JOIN hourly h USING (ns, t)
),
stats AS (
    SELECT *, avg(volume) OVER w AS m, stddev_samp(volume) OVER w AS sd, count(volume) OVER w AS k
    FROM filled
    WINDOW w AS (PARTITION BY ns ORDER BY t ROWS BETWEEN 24 PRECEDING AND 1 PRECEDING)
),
scored AS (
    SELECT ns, t, volume, CASE WHEN k >= 2 AND sd > 0 THEN (volume - m) / sd END AS zscore FROM stats
)
SELECT ns, t, volume, zscore, abs(zscore) >= 3 AS anomaly FROM scored
