links AS (
    SELECT unnest(list_distinct(list_concat(
            regexp_extract_all(message, '[A-Z][A-Z0-9]+-[0-9]+'),
            regexp_extract_all(coalesce(json_extract_string(payload_json, '$.ticket_id'), ''), '[A-Z][A-Z0-9]+-[0-9]+')))) AS ticket_id,
        coalesce(json_extract_string(payload_json, '$.commit_sha'), '') AS commit_sha
    FROM parsed WHERE event_type = 'commit'
)
SELECT ticket_id, count(DISTINCT nullif(commit_sha, ''))::BIGINT AS commits
FROM links WHERE ticket_id IN (SELECT event_id FROM parsed WHERE event_type = 'ticket_transition')
GROUP BY ticket_id
