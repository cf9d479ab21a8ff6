lane_rows AS (
    SELECT r.lane, (m.ts_ingest AT TIME ZONE 'UTC')::DATE AS load_date, m.topic, m.kafka_partition, m.kafka_offset
    FROM lane_messages m JOIN lane_registry r USING (topic) WHERE r.enabled
),
received AS (
    SELECT load_date, lane, count(*) AS received, count(DISTINCT (topic, kafka_partition, kafka_offset)) AS records
    FROM lane_rows GROUP BY ALL
),
stored AS (
    SELECT ts_ingest::DATE AS load_date, source AS lane, count(*) AS stored, count(DISTINCT ts_event::DATE) AS event_dates
    FROM parsed GROUP BY ALL
)
SELECT load_date, lane, received::BIGINT AS received, coalesce(stored, 0)::BIGINT AS stored,
    (records - coalesce(stored, 0))::BIGINT AS rejected, coalesce(event_dates, 0)::BIGINT AS event_dates
FROM received LEFT JOIN stored USING (load_date, lane)
