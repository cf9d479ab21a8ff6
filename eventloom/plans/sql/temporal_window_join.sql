inc AS (
    SELECT p.topic, p.kafka_partition, p.kafka_offset, p.event_id AS incident_id, d.service, p.ts_event AS opened
    FROM parsed p JOIN dims d USING (topic, kafka_partition, kafka_offset)
    WHERE p.event_type = 'incident' AND p.op = 'c'
),
calls AS (
    SELECT d.service, p.ts_event
    FROM parsed p JOIN dims d USING (topic, kafka_partition, kafka_offset)
    WHERE p.event_type = 'api_call'
)
SELECT i.incident_id, i.service, i.opened, count(c.ts_event)::BIGINT AS calls
FROM inc i LEFT JOIN calls c ON c.service = i.service
    AND c.ts_event BETWEEN i.opened - INTERVAL 60 MINUTE AND i.opened
GROUP BY i.topic, i.kafka_partition, i.kafka_offset, i.incident_id, i.service, i.opened
