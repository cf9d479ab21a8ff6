SELECT 'parsed' AS table_name,
    count(*) FILTER (WHERE (ts_event::DATE + 90)::TIMESTAMP > (SELECT as_of FROM watermark))::BIGINT AS rows_kept,
    count(*) FILTER (WHERE NOT (ts_event::DATE + 90)::TIMESTAMP > (SELECT as_of FROM watermark))::BIGINT AS rows_removed
FROM parsed
UNION ALL
SELECT 'fact_events_minute',
    count(*) FILTER (WHERE (t_min::DATE + 365)::TIMESTAMP > (SELECT as_of FROM watermark))::BIGINT,
    count(*) FILTER (WHERE NOT (t_min::DATE + 365)::TIMESTAMP > (SELECT as_of FROM watermark))::BIGINT
FROM counts
UNION ALL
SELECT 'fact_latency_minute',
    count(*) FILTER (WHERE (t_min::DATE + 180)::TIMESTAMP > (SELECT as_of FROM watermark))::BIGINT,
    count(*) FILTER (WHERE NOT (t_min::DATE + 180)::TIMESTAMP > (SELECT as_of FROM watermark))::BIGINT
FROM latency
UNION ALL
SELECT 'fact_jira_start_hour',
    count(*) FILTER (WHERE t_hour::DATE + INTERVAL 2 YEAR > (SELECT as_of FROM watermark))::BIGINT,
    count(*) FILTER (WHERE NOT t_hour::DATE + INTERVAL 2 YEAR > (SELECT as_of FROM watermark))::BIGINT
FROM (
    SELECT date_trunc('hour', ts_ingest) AS t_hour, ns, source AS lane, count(*) AS c
    FROM parsed WHERE event_type = 'ticket_transition' AND lower(trim(status)) = 'in progress' GROUP BY ALL
)
