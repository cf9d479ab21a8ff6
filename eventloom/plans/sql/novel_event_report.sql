days AS (SELECT DISTINCT ts_ingest::DATE AS d FROM parsed),
scored AS (
    SELECT d, ns, event_type, op, status, -log2(count(*) / sum(count(*)) OVER (PARTITION BY d)) AS surprisal
    FROM parsed JOIN days ON ts_ingest > d - INTERVAL 1 DAY AND ts_ingest <= d::TIMESTAMP GROUP BY d, ns, event_type, op, status
)
SELECT p.ts_ingest::DATE AS d, p.ns, p.event_type, p.op, p.status, count(*)::BIGINT AS events, any_value(s.surprisal) AS surprisal
FROM parsed p LEFT JOIN scored s ON s.d = p.ts_ingest::DATE AND s.ns = p.ns AND s.event_type = p.event_type AND s.op = p.op AND s.status = p.status
WHERE (s.surprisal IS NULL OR s.surprisal >= 10) AND p.ts_ingest::DATE IN (SELECT d FROM scored)
GROUP BY p.ts_ingest::DATE, p.ns, p.event_type, p.op, p.status
