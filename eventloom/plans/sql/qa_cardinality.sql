SELECT 'cardinality' AS "check", 'ns' AS subject, count(DISTINCT ns)::DOUBLE AS observed,
    10000.0::DOUBLE AS threshold, observed < 10000 AS passed
FROM counts
