SELECT d.service, d.host, d.pod,
    count(*) FILTER (WHERE a.source = 'splunk_alerts')::BIGINT AS splunk_alerts,
    count(*) FILTER (WHERE a.source = 'dynatrace_alerts')::BIGINT AS dynatrace_alerts
FROM alerts a JOIN dims d USING (topic, kafka_partition, kafka_offset)
WHERE a.source IN ('splunk_alerts', 'dynatrace_alerts')
GROUP BY ALL
