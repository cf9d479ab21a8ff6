landed AS (
    SELECT topic, kafka_partition, kafka_offset, msg_key, (ts_ingest AT TIME ZONE 'UTC') AS ts_ingest, value,
        (ts_ingest AT TIME ZONE 'UTC')::DATE AS d
    FROM lane_messages
    QUALIFY row_number() OVER (PARTITION BY topic, kafka_partition, kafka_offset ORDER BY value) = 1
)
SELECT * FROM landed WHERE d + 3 > (SELECT as_of FROM watermark)::DATE
