tk AS (
    SELECT ns, event_id, ts_event, ts_ingest, topic, kafka_partition, kafka_offset, lower(trim(status)) AS st
    FROM parsed WHERE event_type = 'ticket_transition'
),
seq AS (
    SELECT *, lag(st) OVER (PARTITION BY event_id ORDER BY ts_event, ts_ingest, topic, kafka_partition, kafka_offset) AS prev
    FROM tk
)
SELECT date_trunc('hour', ts_event) AS t_hour, ns, count(*)::BIGINT AS moves
FROM seq WHERE st = 'in progress' AND (prev IS NULL OR prev <> st) GROUP BY ALL
