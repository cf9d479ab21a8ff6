flagged AS (
    SELECT make_timestamp((epoch_us(a.ts_event) // 300000000) * 300000000) AS t,
        (a.severity = 'error')::INTEGER AS errors,
        (lower(a.event_type) IN ('alert', 'incident')
          OR ((a.source IN ('splunk', 'dynatrace') OR starts_with(a.source, 'splunk_') OR starts_with(a.source, 'dynatrace_'))
              AND a.severity IN ('warn', 'error', 'critical')))::INTEGER AS alerts,
        (a.event_type = 'incident')::INTEGER AS incidents,
        (a.event_type = 'deploy')::INTEGER AS deploys,
        (a.event_type = 'ticket_transition')::INTEGER AS tickets
    FROM parsed a
),
per_bucket AS (
    SELECT t, sum(errors) AS errors, sum(alerts) AS alerts, sum(incidents) AS incidents,
        sum(deploys) AS deploys, sum(tickets) AS tickets
    FROM flagged GROUP BY t
),
spine AS (
    SELECT unnest(generate_series((SELECT min(t) FROM per_bucket), (SELECT max(t) FROM per_bucket), INTERVAL 5 MINUTE)) AS t
)
SELECT s.t, coalesce(b.errors, 0)::BIGINT AS errors, coalesce(b.alerts, 0)::BIGINT AS alerts,
    coalesce(b.incidents, 0)::BIGINT AS incidents, coalesce(b.deploys, 0)::BIGINT AS deploys,
    coalesce(b.tickets, 0)::BIGINT AS tickets
FROM spine s LEFT JOIN per_bucket b USING (t)
