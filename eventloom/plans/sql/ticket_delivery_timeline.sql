moves AS (
    SELECT event_id AS ticket_id, lower(trim(status)) AS st, ts_event FROM parsed WHERE event_type = 'ticket_transition' AND event_id <> ''
),
tickets AS (
    SELECT ticket_id, min(ts_event) FILTER (st = 'open') AS opened, min(ts_event) FILTER (st = 'in progress') AS started FROM moves GROUP BY ticket_id
),
commits AS (
    SELECT coalesce(json_extract_string(payload_json, '$.commit_sha'), '') AS sha, ts_event,
        unnest(list_distinct(regexp_extract_all(message, '[A-Z][A-Z0-9]+-[0-9]+')
            || regexp_extract_all(coalesce(json_extract_string(payload_json, '$.ticket_id'), ''), '[A-Z][A-Z0-9]+-[0-9]+'))) AS ticket_id
    FROM parsed WHERE event_type = 'commit'
),
firsts AS (
    SELECT ticket_id, sha, min(ts_event) AS committed FROM commits GROUP BY ALL
),
deploys AS (
    SELECT json_extract_string(payload_json, '$.commit_sha') AS sha, ts_event FROM parsed WHERE event_type = 'deploy'
)
SELECT ticket_id, opened, started,
    (SELECT min(committed) FROM firsts f WHERE f.ticket_id = t.ticket_id) AS first_commit,
    (SELECT min(d.ts_event) FROM firsts f JOIN deploys d ON d.sha = f.sha AND f.sha <> '' AND d.ts_event >= f.committed WHERE f.ticket_id = t.ticket_id) AS first_deploy,
    (SELECT min(ts_event) FROM moves m WHERE m.ticket_id = t.ticket_id AND st = 'done' AND m.ts_event >= t.opened) AS done,
    (SELECT count(DISTINCT sha) FROM commits c WHERE c.ticket_id = t.ticket_id AND sha <> '') AS commits
FROM tickets t
