daily AS (
    SELECT p.ts_event::DATE AS d, dm.service,
        count(*) FILTER (WHERE lower(p.event_type) IN ('alert', 'incident')
            OR ((p.source IN ('splunk', 'dynatrace') OR starts_with(p.source, 'splunk_') OR starts_with(p.source, 'dynatrace_'))
                AND p.severity IN ('warn', 'error', 'critical'))) AS alerts,
        count(*) FILTER (WHERE p.event_type = 'incident' AND p.op = 'c') AS incidents,
        count(*) FILTER (WHERE p.event_type = 'deploy') AS deploys,
        count(*) FILTER (WHERE p.event_type = 'deploy' AND p.status = 'failed') AS failed_deploys
    FROM parsed p JOIN dims dm USING (topic, kafka_partition, kafka_offset)
    GROUP BY ALL
)
SELECT daily.d, daily.service, c.team, alerts::BIGINT AS alerts, incidents::BIGINT AS incidents,
    deploys::BIGINT AS deploys, failed_deploys::BIGINT AS failed_deploys
FROM daily LEFT JOIN service_catalog c ON c.service = daily.service
WHERE alerts + incidents + deploys > 0
