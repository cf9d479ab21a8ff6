win AS (
    SELECT * FROM parsed
    WHERE ts_ingest > (SELECT as_of FROM watermark) - INTERVAL 24 HOUR
      AND ts_ingest <= (SELECT as_of FROM watermark)
),
keyed AS (
    SELECT ns, event_type, op, status, count(*) AS c FROM win GROUP BY ALL
)
SELECT ns, event_type, op, status, (SELECT as_of FROM watermark) AS asof_ts,
    -log2(c / (SELECT count(*) FROM win)) AS surprisal
FROM keyed
