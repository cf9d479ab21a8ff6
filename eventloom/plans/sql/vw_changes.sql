SELECT ts_event, ts_ingest, source, ns, event_id, op, status,
    coalesce(json_extract_string(payload_json, '$.commit_sha'), '') AS commit_sha,
    coalesce(json_extract_string(payload_json, '$.ticket_id'), '') AS ticket_id,
    message
FROM parsed WHERE event_type IN ('cdc', 'commit', 'deploy', 'change')
