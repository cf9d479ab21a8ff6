svc_min AS (
    SELECT p.event_type, date_trunc('minute', p.ts_event) AS t_min, d.service, count(*) AS c
    FROM parsed p JOIN dims d USING (topic, kafka_partition, kafka_offset)
    WHERE p.event_type IN ('deploy', 'incident') AND p.op = 'c' GROUP BY ALL
),
dep AS (SELECT t_min, service, c FROM svc_min WHERE event_type = 'deploy'),
inc AS (SELECT t_min, service, c FROM svc_min WHERE event_type = 'incident')
SELECT dep.t_min, dep.service, dep.c::BIGINT AS deploys, coalesce(sum(inc.c), 0)::BIGINT AS incidents_next_30m
FROM dep LEFT JOIN inc ON inc.service = dep.service
    AND inc.t_min BETWEEN dep.t_min AND dep.t_min + INTERVAL 30 MINUTE
GROUP BY dep.t_min, dep.service, dep.c
