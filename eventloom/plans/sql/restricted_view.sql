SELECT ts_event, ts_ingest, source, ns, event_type, op, status, severity,
    sha256(event_id) AS event_id, sha256(message) AS message
FROM parsed WHERE ns <> 'security'
