SELECT date_trunc('minute', p.ts_event) AS t_min, d.service, count(*)::BIGINT AS c
FROM parsed p JOIN dims d USING (topic, kafka_partition, kafka_offset)
WHERE p.event_type = 'deploy' AND p.op = 'c' GROUP BY ALL
