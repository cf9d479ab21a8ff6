per_min AS (
    SELECT d.service, date_trunc('minute', p.ts_event) AS t,
        count(*) FILTER (WHERE p.severity = 'error') AS errors,
        count(*) FILTER (WHERE p.event_type = 'deploy') AS deploys,
        count(*) FILTER (WHERE p.event_type = 'ticket_transition') AS tickets
    FROM parsed p JOIN dims d USING (topic, kafka_partition, kafka_offset) GROUP BY ALL
)
SELECT b.service, b.t,
    coalesce(e.errors, 0)::BIGINT AS errors_m5,
    coalesce(dp.deploys, 0)::BIGINT AS deploys_m15,
    coalesce(tk.tickets, 0)::BIGINT AS tickets_p30
FROM per_min b
LEFT JOIN per_min e ON e.service = b.service AND e.t = b.t - INTERVAL 5 MINUTE
LEFT JOIN per_min dp ON dp.service = b.service AND dp.t = b.t - INTERVAL 15 MINUTE
LEFT JOIN per_min tk ON tk.service = b.service AND tk.t = b.t + INTERVAL 30 MINUTE
