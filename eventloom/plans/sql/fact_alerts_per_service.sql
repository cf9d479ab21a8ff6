SELECT a.severity, a.ns, d.service, count(*)::BIGINT AS c
FROM alerts a JOIN dims d USING (topic, kafka_partition, kafka_offset) GROUP BY ALL
