placed AS (
    SELECT p.*, d.service FROM parsed p JOIN dims d USING (topic, kafka_partition, kafka_offset)
),
deployed AS (
    SELECT i.topic, i.kafka_partition, i.kafka_offset, d.event_id AS deploy_id, d.ts_event AS deployed_at,
        json_extract_string(d.payload_json, '$.commit_sha') AS commit_sha
    FROM placed i JOIN placed d ON d.event_type = 'deploy' AND d.service = i.service AND d.service <> ''
        AND d.ts_event BETWEEN i.ts_event - INTERVAL 30 MINUTE AND i.ts_event
    WHERE i.event_type = 'incident' AND i.op = 'c'
    QUALIFY row_number() OVER (PARTITION BY i.topic, i.kafka_partition, i.kafka_offset
        ORDER BY d.ts_event DESC, d.ts_ingest DESC, d.topic DESC, d.kafka_partition DESC, d.kafka_offset DESC) = 1
),
commits AS (
    SELECT json_extract_string(payload_json, '$.commit_sha') AS commit_sha, json_extract_string(payload_json, '$.author') AS author,
        list_sort(list_distinct(regexp_extract_all(message, '[A-Z][A-Z0-9]+-[0-9]+')
            || regexp_extract_all(coalesce(json_extract_string(payload_json, '$.ticket_id'), ''), '[A-Z][A-Z0-9]+-[0-9]+'))) AS ticket_ids
    FROM parsed WHERE event_type = 'commit' AND json_extract_string(payload_json, '$.commit_sha') <> ''
    QUALIFY row_number() OVER (PARTITION BY json_extract_string(payload_json, '$.commit_sha')
        ORDER BY ts_event, ts_ingest, topic, kafka_partition, kafka_offset) = 1
)
SELECT i.topic, i.kafka_partition, i.kafka_offset, i.event_id AS incident_id, i.service, i.ts_event AS opened,
    deploy_id, deployed_at, commit_sha, author, coalesce(ticket_ids, []) AS ticket_ids
FROM placed i LEFT JOIN deployed USING (topic, kafka_partition, kafka_offset) LEFT JOIN commits USING (commit_sha)
WHERE i.event_type = 'incident' AND i.op = 'c'
