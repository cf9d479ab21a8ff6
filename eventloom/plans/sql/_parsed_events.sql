-- Common table expressions shared by the reference SQL of every job.
-- Written for DuckDB over the stored tables registered as views.
-- lanes:    enabled lane topics
-- records:  one row per distinct record (copies collapse), trimmed value
-- classified: reject reason, NULL when the value is one JSON object
-- parsed:   the typed event table
-- counts:   events per ingest minute, ns, event type, op and lane
-- alerts:   rows of the alert view, all parsed columns
-- dims:     canonical service, env, account, region, host and pod per record
-- latency:  p50 / p95 of lags capped at 30000 ms per ingest minute, ns and lane
lanes AS (
    SELECT topic, lane FROM lane_registry WHERE enabled
),
records AS (
    SELECT m.topic, m.kafka_partition, m.kafka_offset, m.msg_key,
           (m.ts_ingest AT TIME ZONE 'UTC') AS ts_ingest, m.value, l.lane,
           trim(m.value, ' ' || chr(9) || chr(10) || chr(13) || chr(12) || chr(11)) AS t
    FROM lane_messages m JOIN lanes l USING (topic)
    QUALIFY row_number() OVER (PARTITION BY m.topic, m.kafka_partition, m.kafka_offset ORDER BY m.value) = 1
),
classified AS (
    SELECT *,
        CASE WHEN value IS NULL THEN 'null'
             WHEN t = '' THEN 'blank'
             WHEN NOT json_valid(t) THEN 'malformed'
             WHEN json_type(t) <> 'OBJECT' THEN 'not_object'
        END AS reject_reason
    FROM records
),
envelopes AS (
    SELECT topic, kafka_partition, kafka_offset, ts_ingest, lane,
        trim(json_extract_string(t, '$.ts_event'), ' ' || chr(9) || chr(10) || chr(13)) AS s,
        json_extract_string(t, '$.event_type') AS event_type,
        json_extract_string(t, '$.ns') AS ns,
        json_extract_string(t, '$.event_id') AS event_id,
        json_extract_string(t, '$.severity') AS severity,
        json_extract_string(t, '$.op') AS op,
        json_type(t, '$.payload') AS payload_type,
        json_extract(t, '$.payload') AS payload_obj,
        json_extract_string(t, '$.payload') AS payload_str
    FROM classified WHERE reject_reason IS NULL
),
typed AS (
    SELECT *,
        CASE
            WHEN regexp_full_match(s, '\d{4}-\d{2}-\d{2}([T ]\d{2}:\d{2}(:\d{2}(\.\d{1,9})?)?)?')
                THEN try_cast(s AS TIMESTAMP)
            WHEN regexp_full_match(s, '\d{4}-\d{2}-\d{2}([T ]\d{2}:\d{2}(:\d{2}(\.\d{1,9})?)?)?(Z|z|[+-]\d{2}(:?\d{2})?)')
                THEN try_cast(s AS TIMESTAMPTZ) AT TIME ZONE 'UTC'
            WHEN regexp_full_match(s, '\d{13}') THEN epoch_ms(s::BIGINT)
            WHEN regexp_full_match(s, '\d{1,12}') THEN make_timestamp(s::BIGINT * 1000000)
            WHEN regexp_full_match(s, '\d{14}') THEN try_strptime(s, '%Y%m%d%H%M%S')
            WHEN regexp_full_match(s, '\d{2}/\d{2}/\d{4} \d{2}:\d{2}:\d{2}') THEN try_strptime(s, '%d/%m/%Y %H:%M:%S')
            WHEN regexp_full_match(s, '[A-Za-z]{3}, \d{1,2} [A-Za-z]{3} \d{4} \d{2}:\d{2}:\d{2} (GMT|UTC|UT|Z|[+-]\d{4})')
                THEN try_strptime(
                    regexp_extract(s, '^[A-Za-z]{3}, (.*) (\S+)$', 1) || ' ' ||
                    CASE WHEN regexp_full_match(regexp_extract(s, ' (\S+)$', 1), '[+-]\d{4}')
                         THEN regexp_extract(s, ' (\S+)$', 1) ELSE '+0000' END,
                    '%d %b %Y %H:%M:%S %z') AT TIME ZONE 'UTC'
        END AS ts_parsed,
        CASE payload_type
            WHEN 'OBJECT' THEN payload_obj::VARCHAR
            WHEN 'VARCHAR' THEN CASE WHEN json_valid(payload_str) THEN
                CASE WHEN json_type(payload_str) = 'OBJECT' THEN json(payload_str)::VARCHAR END END
        END AS payload_text
    FROM envelopes
),
parsed AS (
    SELECT topic, kafka_partition, kafka_offset,
        date_trunc('millisecond', coalesce(ts_parsed, ts_ingest)) AS ts_event,
        ts_ingest,
        lane AS source,
        coalesce(event_type, '') AS event_type,
        coalesce(ns, '') AS ns,
        coalesce(event_id, '') AS event_id,
        lower(coalesce(severity, '')) AS severity,
        coalesce(op, '') AS op,
        coalesce(json_extract_string(coalesce(payload_text, '{}'), '$.status'), '') AS status,
        coalesce(json_extract_string(coalesce(payload_text, '{}'), '$.message'), '') AS message,
        coalesce(payload_text, '{}') AS payload_json
    FROM typed
),
counts AS (
    SELECT date_trunc('minute', ts_ingest) AS t_min, ns, event_type, op, source AS lane, count(*)::BIGINT AS c
    FROM parsed GROUP BY ALL
),
watermark AS (
    SELECT max(ts_ingest AT TIME ZONE 'UTC') AS as_of FROM lane_messages
),
lags AS (
    SELECT date_trunc('minute', ts_ingest) AS t_min, ns, source AS lane,
           least(epoch_ms(ts_ingest) - epoch_ms(ts_event), 30000) AS lag
    FROM parsed WHERE epoch_ms(ts_ingest) - epoch_ms(ts_event) >= 0
),
lag_hist AS (
    SELECT t_min, ns, lane, lag, count(*) AS c FROM lags GROUP BY ALL
),
lag_ranked AS (
    SELECT *,
        sum(c) OVER (PARTITION BY t_min, ns, lane ORDER BY lag ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS cum,
        sum(c) OVER (PARTITION BY t_min, ns, lane) AS n
    FROM lag_hist
),
latency AS (
    SELECT t_min, ns, lane,
        min(lag) FILTER (WHERE cum > n * 5000 // 10000)::BIGINT AS p50_ms,
        min(lag) FILTER (WHERE cum > n * 9500 // 10000)::BIGINT AS p95_ms
    FROM lag_ranked GROUP BY t_min, ns, lane
),
alerts AS (
    SELECT * FROM parsed
    WHERE lower(event_type) IN ('alert', 'incident')
       OR ((source IN ('splunk', 'dynatrace') OR starts_with(source, 'splunk_') OR starts_with(source, 'dynatrace_'))
           AND severity IN ('warn', 'error', 'critical'))
),
dim_cand AS (
    SELECT topic, kafka_partition, kafka_offset,
        nullif(coalesce(json_extract_string(payload_json, '$.service'), ''), '') AS svc,
        nullif(coalesce(json_extract_string(payload_json, '$.labels.app'), ''), '') AS app,
        nullif(coalesce(json_extract_string(payload_json, '$.repo'), ''), '') AS repo,
        coalesce(json_extract_string(payload_json, '$.host'), '') AS host,
        nullif(coalesce(json_extract_string(payload_json, '$.env'), ''), '') AS penv,
        nullif(coalesce(json_extract_string(payload_json, '$.labels.env'), ''), '') AS lenv,
        coalesce(json_extract_string(payload_json, '$.account_id'), '') AS account_id,
        coalesce(json_extract_string(payload_json, '$.region'), '') AS region,
        coalesce(json_extract_string(payload_json, '$.pod'), '') AS pod
    FROM parsed
),
dim_picked AS (
    SELECT *,
        nullif(regexp_replace(split_part(host, '.', 1), '-[0-9]+$', ''), '') AS hst,
        coalesce(svc, app, repo, nullif(regexp_replace(split_part(host, '.', 1), '-[0-9]+$', ''), '')) AS candidate,
        CASE WHEN svc IS NOT NULL THEN '*' WHEN app IS NOT NULL THEN 'label' WHEN repo IS NOT NULL THEN 'repo'
             WHEN nullif(regexp_replace(split_part(host, '.', 1), '-[0-9]+$', ''), '') IS NOT NULL THEN 'host' END AS ckind
    FROM dim_cand
),
dim_lookup AS (
    SELECT alias, kind, min(service) AS service FROM service_aliases GROUP BY ALL
    UNION ALL
    SELECT alias, '*' AS kind, min(service) AS service FROM service_aliases GROUP BY ALL
),
dims AS (
    SELECT p.topic, p.kafka_partition, p.kafka_offset,
        coalesce(l.service, lower(p.candidate), '') AS service,
        coalesce(p.penv, p.lenv, CASE WHEN split_part(p.host, '.', 2) IN ('prod', 'stage', 'dev') THEN split_part(p.host, '.', 2) END, '') AS env,
        p.account_id, p.region, p.host, p.pod
    FROM dim_picked p LEFT JOIN dim_lookup l ON p.candidate = l.alias AND p.ckind = l.kind
)
