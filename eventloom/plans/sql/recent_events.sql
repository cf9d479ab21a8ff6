SELECT ts_ingest AS time, ns, event_type, op, severity, status, substring(message, 1, 200) AS message_200,
    kafka_offset, topic, kafka_partition
FROM parsed
WHERE ts_ingest >= (SELECT as_of FROM watermark) - INTERVAL 1 HOUR
ORDER BY ts_ingest DESC, ts_event DESC, topic, kafka_partition, kafka_offset
LIMIT 200
