states AS (
    SELECT ns, event_id, ts_event, lower(trim(status)) AS st,
        lag(lower(trim(status))) OVER (PARTITION BY ns, event_id ORDER BY ts_event, ts_ingest, topic, kafka_partition, kafka_offset) AS before
    FROM parsed WHERE lower(event_type) = 'alert' AND event_id <> '' AND lower(trim(status)) IN ('firing', 'resolved')
)
SELECT date_trunc('hour', ts_event) AS t_hour, ns, event_id, count(*) AS changes
FROM states WHERE st <> before GROUP BY ALL HAVING count(*) > 3
