found AS (
    SELECT topic, kafka_partition, kafka_offset, event_type, event_id,
        list_distinct(list_concat(
            regexp_extract_all(message, '[A-Z][A-Z0-9]+-[0-9]+'),
            regexp_extract_all(coalesce(json_extract_string(payload_json, '$.ticket_id'), ''), '[A-Z][A-Z0-9]+-[0-9]+'))) AS ids
    FROM parsed WHERE event_type IN ('commit', 'comment')
)
SELECT topic, kafka_partition, kafka_offset, event_type, event_id, unnest(ids) AS ticket_id FROM found
