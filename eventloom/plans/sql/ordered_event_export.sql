SELECT ts_event, ts_ingest, source, ns, event_type, op, status, severity, event_id, message
FROM parsed ORDER BY ts_ingest, ts_event, event_id, kafka_offset
