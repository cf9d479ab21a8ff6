mentions AS (
    SELECT unnest(list_distinct(regexp_extract_all(message, '[A-Z][A-Z0-9]+-[0-9]+'))) AS ticket_id
    FROM parsed WHERE event_type = 'comment'
)
SELECT ticket_id, count(*)::BIGINT AS comments
FROM mentions WHERE ticket_id IN (SELECT event_id FROM parsed WHERE event_type = 'ticket_transition')
GROUP BY ticket_id
