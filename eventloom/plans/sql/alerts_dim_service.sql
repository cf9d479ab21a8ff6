SELECT a.ts_ingest, a.event_id, a.severity, d.service, c.team, c.tier::INTEGER AS tier, c.oncall,
    a.topic, a.kafka_partition, a.kafka_offset
FROM alerts a JOIN dims d USING (topic, kafka_partition, kafka_offset)
LEFT JOIN service_catalog c ON c.service = d.service
