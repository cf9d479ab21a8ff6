SELECT topic, kafka_partition, kafka_offset, ts_event, ts_ingest, source, event_type, ns,
       event_id, severity, op, status, message, payload_json
FROM parsed
