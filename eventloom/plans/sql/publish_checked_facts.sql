days AS (
    SELECT DISTINCT lane, unnest(generate_series((SELECT min(ts_ingest)::DATE FROM parsed), (SELECT max(ts_ingest)::DATE FROM parsed), INTERVAL 1 DAY))::DATE AS d
    FROM lane_registry WHERE enabled
),
rows_ AS (
    SELECT source AS lane, ts_ingest::DATE AS d, ns, ns = '' OR event_type = '' OR op = '' AS held, epoch_ms(ts_ingest) - epoch_ms(ts_event) AS lag FROM parsed
),
totals AS (
    SELECT lane, d, count(*) FILTER (NOT held) AS events, count(*) FILTER (held) AS held, count(DISTINCT ns) FILTER (NOT held) AS namespaces FROM rows_ GROUP BY ALL
),
ranked AS (
    SELECT lane, d, lag, row_number() OVER (PARTITION BY lane, d ORDER BY lag) - 1 AS place, count(*) OVER (PARTITION BY lane, d) AS n
    FROM rows_ WHERE NOT held AND lag >= 0
),
p95 AS (
    SELECT lane, d, lag FROM ranked WHERE place = n * 95 // 100
),
gates AS (
    SELECT lane, d, coalesce(events, 0) AS events, coalesce(held, 0) AS held,
        list_filter([CASE WHEN namespaces >= 10000 THEN 'cardinality' END, CASE WHEN lag >= 30000 THEN 'latency_cap' END,
            CASE WHEN coalesce(events, 0) = 0 THEN 'non_empty' END], lambda x: x IS NOT NULL) AS failed
    FROM days LEFT JOIN totals USING (lane, d) LEFT JOIN p95 USING (lane, d)
)
SELECT lane, d, events, held, failed, len(failed) = 0 AS published FROM gates
