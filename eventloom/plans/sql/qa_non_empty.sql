SELECT 'non_empty' AS "check", 'fact_events_minute' AS subject,
    count(*) FILTER (WHERE t_min::DATE = (SELECT as_of FROM watermark)::DATE)::DOUBLE AS observed,
    0.0::DOUBLE AS threshold, observed > 0 AS passed
FROM counts
