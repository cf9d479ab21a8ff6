SELECT date_trunc('minute', ts_ingest) AS t_min, ns, source AS lane, count(*)::BIGINT AS c
FROM parsed WHERE status IN ('failed', 'payment_failed') GROUP BY ALL
