SELECT t_min, ns, lane, p50_ms, p95_ms FROM latency
