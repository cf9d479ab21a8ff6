ranked AS (
    SELECT *, row_number() OVER (PARTITION BY ns, event_id
        ORDER BY ts_event DESC, ts_ingest DESC, topic DESC, kafka_partition DESC, kafka_offset DESC) AS rn
    FROM parsed
)
SELECT ns, event_id, ts_event, ts_ingest, event_type, op, status, message
FROM ranked WHERE rn = 1 AND op <> 'd'
