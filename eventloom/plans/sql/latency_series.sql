SELECT * FROM (
    SELECT t_min AS time, 'p50' AS series, p50_ms AS value FROM latency
    UNION ALL
    SELECT t_min AS time, 'p95' AS series, p95_ms AS value FROM latency
) ORDER BY time, series, value
