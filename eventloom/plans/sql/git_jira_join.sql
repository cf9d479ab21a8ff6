commits AS (
    SELECT ts_event AS commit_ts,
        coalesce(json_extract_string(payload_json, '$.ticket_id'), '') AS ticket_id,
        coalesce(json_extract_string(payload_json, '$.commit_sha'), '') AS commit_sha,
        coalesce(json_extract_string(payload_json, '$.author'), '') AS author
    FROM parsed
    WHERE event_type = 'commit' AND ts_event >= (SELECT as_of FROM watermark) - INTERVAL 7 DAY
)
SELECT c.commit_ts, t.ts_event AS ticket_ts, c.ticket_id, c.commit_sha, c.author
FROM commits c JOIN parsed t ON t.event_type = 'ticket_transition' AND t.event_id = c.ticket_id
WHERE c.ticket_id <> ''
