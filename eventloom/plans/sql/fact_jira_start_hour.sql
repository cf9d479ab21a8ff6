SELECT date_trunc('hour', ts_ingest) AS t_hour, ns, source AS lane, count(*)::BIGINT AS c
FROM parsed WHERE event_type = 'ticket_transition' AND lower(trim(status)) = 'in progress' GROUP BY ALL
