bounds AS (
    SELECT date_trunc('minute', as_of) - INTERVAL 10 MINUTE AS lo, date_trunc('minute', as_of) AS hi FROM watermark
),
lanes_seen AS (SELECT DISTINCT source AS lane FROM parsed),
obs AS (
    SELECT source AS lane, count(*) AS o FROM parsed, bounds
    WHERE ts_ingest >= bounds.lo AND ts_ingest < bounds.hi GROUP BY source
),
thr AS (
    SELECT lane, sum(c) AS t FROM counts, bounds
    WHERE t_min >= bounds.lo AND t_min < bounds.hi GROUP BY lane
)
SELECT 'reconcile' AS "check", l.lane AS subject, coalesce(obs.o, 0)::DOUBLE AS observed,
    coalesce(thr.t, 0)::DOUBLE AS threshold, coalesce(obs.o, 0) = coalesce(thr.t, 0) AS passed
FROM lanes_seen l LEFT JOIN obs USING (lane) LEFT JOIN thr USING (lane)
