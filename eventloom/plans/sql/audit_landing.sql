offsets AS (
    SELECT topic, kafka_partition, kafka_offset, lead(kafka_offset) OVER (PARTITION BY topic, kafka_partition ORDER BY kafka_offset) AS following
    FROM (SELECT DISTINCT topic, kafka_partition, kafka_offset FROM lane_messages)
),
present AS (
    SELECT topic, kafka_partition, count(*) AS records, sum(following - kafka_offset - 1) AS missing,
        min(kafka_offset + 1) FILTER (WHERE following > kafka_offset + 1) AS first_missing
    FROM offsets GROUP BY ALL
),
arrivals AS (
    SELECT topic, kafka_partition, kafka_offset,
        epoch_us(ts_ingest) - lag(epoch_us(ts_ingest)) OVER (PARTITION BY topic, kafka_partition ORDER BY ts_ingest) AS silence
    FROM lane_messages
)
SELECT topic, kafka_partition, min(kafka_offset) AS first_offset, max(kafka_offset) AS last_offset, any_value(records)::BIGINT AS records,
    (count(*) - any_value(records))::BIGINT AS copies, coalesce(any_value(missing), 0)::BIGINT AS missing, any_value(first_missing) AS first_missing,
    coalesce(max(silence), 0) / 1e6 AS longest_silence_s
FROM arrivals JOIN present USING (topic, kafka_partition) GROUP BY topic, kafka_partition
