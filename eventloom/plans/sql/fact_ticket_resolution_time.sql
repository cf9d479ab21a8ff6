tk AS (
    SELECT ns, event_id, ts_event, lower(trim(status)) AS st FROM parsed WHERE event_type = 'ticket_transition'
),
opened AS (
    SELECT ns, event_id, min(ts_event) AS opened FROM tk WHERE st = 'open' GROUP BY ALL
),
resolved AS (
    SELECT tk.ns, tk.event_id, opened.opened, min(tk.ts_event) AS done
    FROM tk JOIN opened USING (ns, event_id)
    WHERE tk.st = 'done' AND tk.ts_event >= opened.opened GROUP BY ALL
)
SELECT ns, count(*)::BIGINT AS tickets,
    median((epoch_us(done) - epoch_us(opened)) / 60000000.0) AS median_minutes
FROM resolved GROUP BY ns
