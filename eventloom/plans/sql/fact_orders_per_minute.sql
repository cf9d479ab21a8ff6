SELECT date_trunc('minute', ts_ingest) AS t_min, ns,
    count(*) FILTER (WHERE op = 'c')::BIGINT AS creates,
    count(*) FILTER (WHERE op = 'u')::BIGINT AS updates,
    count(*) FILTER (WHERE op = 'd')::BIGINT AS deletes
FROM parsed WHERE event_type = 'order' GROUP BY ALL
