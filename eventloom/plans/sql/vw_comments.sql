mentions AS (
    SELECT *, regexp_extract_all(message, '[A-Z][A-Z0-9]+-[0-9]+') AS found
    FROM parsed WHERE event_type = 'comment'
)
SELECT ts_event, ts_ingest, source, ns, event_id, message,
    list_filter(found, lambda x, i: list_position(found, x) = i) AS ticket_ids
FROM mentions
