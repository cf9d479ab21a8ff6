per_lane AS (
    SELECT source AS lane,
        count(*) FILTER (WHERE epoch_ms(ts_ingest) - epoch_ms(ts_event) > 30000) AS late,
        count(*) FILTER (WHERE epoch_ms(ts_ingest) - epoch_ms(ts_event) < 0) AS future
    FROM parsed GROUP BY source
)
SELECT 'late' AS "check", lane AS subject, late::DOUBLE AS observed, 0.0::DOUBLE AS threshold, late = 0 AS passed FROM per_lane
UNION ALL
SELECT 'future', lane, future::DOUBLE, 0.0::DOUBLE, future = 0 FROM per_lane
