SELECT 'dim_hygiene' AS "check", subject, observed, 0.0::DOUBLE AS threshold, observed = 0 AS passed FROM (
    SELECT 'ns' AS subject, count(*) FILTER (WHERE ns IS NULL OR ns = '')::DOUBLE AS observed FROM counts
    UNION ALL SELECT 'event_type', count(*) FILTER (WHERE event_type IS NULL OR event_type = '')::DOUBLE FROM counts
    UNION ALL SELECT 'op', count(*) FILTER (WHERE op IS NULL OR op = '')::DOUBLE FROM counts
    UNION ALL SELECT 'lane', count(*) FILTER (WHERE lane IS NULL OR lane = '')::DOUBLE FROM counts
)
