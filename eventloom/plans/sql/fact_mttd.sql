errs AS (
    SELECT p.topic, p.kafka_partition, p.kafka_offset, d.service, p.ts_event
    FROM parsed p JOIN dims d USING (topic, kafka_partition, kafka_offset)
    WHERE p.event_type = 'log' AND p.severity = 'error'
),
al AS (
    SELECT d.service, a.ts_event AS alert_ts
    FROM alerts a JOIN dims d USING (topic, kafka_partition, kafka_offset)
    WHERE a.event_type = 'alert'
),
matched AS (
    SELECT e.service, e.ts_event, al.alert_ts
    FROM errs e ASOF LEFT JOIN al ON al.service = e.service AND al.alert_ts >= e.ts_event
)
SELECT service, count(*)::BIGINT AS errors, count(alert_ts)::BIGINT AS detected,
    avg((epoch_ms(alert_ts) - epoch_ms(ts_event)) / 1000.0) AS mean_detect_s
FROM matched GROUP BY service
