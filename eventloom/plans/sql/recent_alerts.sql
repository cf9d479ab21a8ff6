SELECT ts_ingest, source, ns, severity, status, message, topic, kafka_partition, kafka_offset
FROM parsed WHERE severity IN ('warn', 'error')
ORDER BY ts_ingest DESC, topic, kafka_partition, kafka_offset
LIMIT 500
