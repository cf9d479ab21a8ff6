ranked AS (
    SELECT ns, event_type, op, status, surprisal::DOUBLE AS surprisal,
        row_number() OVER (PARTITION BY ns, event_type, op, status ORDER BY asof_ts DESC, surprisal DESC) AS rn
    FROM score_versions
),
latest AS (SELECT * FROM ranked WHERE rn = 1)
SELECT p.ts_event, p.ts_ingest, p.source, p.ns, p.event_type, p.op, p.status, p.severity, p.event_id, p.message,
    coalesce(l.surprisal, 0.0) AS surprisal_24h
FROM alerts p LEFT JOIN latest l USING (ns, event_type, op, status)
