span AS (SELECT as_of - INTERVAL 6 HOUR AS lo, as_of AS hi FROM watermark),
recent AS (SELECT counts.* FROM counts, span WHERE t_min BETWEEN lo AND hi),
recent_lag AS (SELECT latency.* FROM latency, span WHERE t_min BETWEEN lo AND hi)
SELECT 'events_by_lane' AS panel, t_min AS time, lane AS series, sum(c)::DOUBLE AS value FROM recent GROUP BY t_min, lane
UNION ALL SELECT 'events_by_type', t_min, event_type, sum(c)::DOUBLE FROM recent GROUP BY t_min, event_type
UNION ALL SELECT 'events_by_ns', t_min, ns, sum(c)::DOUBLE FROM recent GROUP BY t_min, ns
UNION ALL SELECT 'latency_series', t_min, 'p50', p50_ms::DOUBLE FROM recent_lag
UNION ALL SELECT 'latency_series', t_min, 'p95', p95_ms::DOUBLE FROM recent_lag
UNION ALL SELECT 'latency_p95_trend', t_min, ns || ' / ' || lane, p95_ms::DOUBLE FROM recent_lag
UNION ALL SELECT 'avg_lag_minute', date_trunc('minute', ts_ingest), '', avg(epoch_ms(ts_ingest) - epoch_ms(ts_event))
    FROM parsed, span WHERE date_trunc('minute', ts_ingest) BETWEEN lo AND hi GROUP BY date_trunc('minute', ts_ingest)
UNION ALL SELECT 'op_mix_by_ns', NULL, ns || ' / ' || op, count(*)::DOUBLE FROM parsed, span WHERE ts_ingest BETWEEN lo AND hi GROUP BY ns, op
UNION ALL (SELECT 'top_noisy_namespaces', NULL, ns, sum(c)::DOUBLE FROM counts, watermark
    WHERE t_min >= as_of - INTERVAL 24 HOUR GROUP BY ns ORDER BY sum(c) DESC, ns LIMIT 10)
UNION ALL SELECT 'events_last_hour', NULL, '', coalesce(sum(c), 0)::DOUBLE FROM counts, watermark WHERE t_min >= as_of - INTERVAL 1 HOUR
