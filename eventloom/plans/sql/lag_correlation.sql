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
),
aligned AS (
    SELECT s.t, coalesce(b.deploys, 0)::DOUBLE AS a, coalesce(b.incidents, 0)::DOUBLE AS b
    FROM spine s LEFT JOIN per_bucket b USING (t)
),
pairs AS (
    SELECT l.lag, x.a, y.b
    FROM aligned x CROSS JOIN range(-12, 13) l(lag)
    JOIN aligned y ON y.t = x.t + l.lag * INTERVAL 5 MINUTE
)
SELECT l.lag::INTEGER AS lag, count(p.a)::BIGINT AS n,
    CASE WHEN stddev_pop(a) * stddev_pop(b) > 0 THEN covar_pop(a, b) / (stddev_pop(a) * stddev_pop(b)) END AS pearson
FROM range(-12, 13) l(lag) LEFT JOIN pairs p ON p.lag = l.lag GROUP BY l.lag
