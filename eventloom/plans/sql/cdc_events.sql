cdc_raw AS (
    SELECT topic, kafka_partition, kafka_offset, (ts_ingest AT TIME ZONE 'UTC') AS ts_ingest, doc_key,
        trim(value, ' ' || chr(9) || chr(10) || chr(13) || chr(12) || chr(11)) AS t
    FROM cdc_changes WHERE value IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY topic, kafka_partition, kafka_offset ORDER BY value) = 1
),
cdc_ok AS (
    SELECT * FROM cdc_raw WHERE json_valid(t) AND json_type(t) = 'OBJECT'
),
cdc_rec AS (
    SELECT topic, kafka_partition, kafka_offset, ts_ingest, doc_key,
        concat_ws('.', json_extract_string(t, '$.source.db'), json_extract_string(t, '$.source.collection')) AS coll,
        json_extract_string(t, '$.source.collection') AS ns,
        json_extract_string(t, '$.source.ts_ms')::BIGINT AS ts_ms,
        json_extract_string(t, '$.op') AS op,
        json_extract_string(t, '$.after') AS after
    FROM cdc_ok
),
cdc_events AS (
    SELECT topic, kafka_partition, kafka_offset, epoch_ms(ts_ms) AS ts_event, ts_ingest,
        'mongodb_cdc' AS source, 'cdc' AS event_type, ns,
        coalesce(json_extract_string(json_extract_string(doc_key, '$.id'), '$."$oid"'), '') AS event_id,
        'info' AS severity, coalesce(op, '') AS op,
        coalesce(CASE WHEN json_valid(after) THEN json_extract_string(after, '$.status') END, '') AS status,
        '' AS message, coalesce(after, '{}') AS payload_json
    FROM cdc_rec WHERE coll IN ('demo.orders')
)
SELECT * FROM cdc_events
