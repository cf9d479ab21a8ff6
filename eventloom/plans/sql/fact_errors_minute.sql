SELECT date_trunc('minute', ts_ingest) AS t_min, ns, count(*)::BIGINT AS events,
    count(*) FILTER (WHERE severity IN ('error', 'warn'))::BIGINT AS errors,
    count(*) FILTER (WHERE severity IN ('error', 'warn')) / count(*) AS error_share
FROM parsed GROUP BY ALL
