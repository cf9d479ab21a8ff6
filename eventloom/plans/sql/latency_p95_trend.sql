SELECT t_min AS time, ns, lane, p95_ms AS value FROM latency ORDER BY time, ns, lane
