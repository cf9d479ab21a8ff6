levels AS (
    SELECT source AS vendor, lower(raw_severity) AS raw, min(level) AS level FROM severity_levels GROUP BY ALL
)
SELECT p.topic, p.kafka_partition, p.kafka_offset, p.source, p.severity, coalesce(l.level, p.severity) AS level
FROM parsed p LEFT JOIN levels l ON split_part(p.source, '_', 1) = l.vendor AND p.severity = l.raw
