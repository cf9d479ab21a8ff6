mix AS (
    SELECT date_trunc('hour', t_min) AS t, ns, event_type, op, sum(c) AS c FROM counts GROUP BY ALL
),
shares AS (
    SELECT t, ns, c, c / sum(c) OVER (PARTITION BY t, ns) AS p FROM mix
)
SELECT t, ns, sum(c)::BIGINT AS events, -sum(p * log2(p)) + 0.0 AS entropy_bits FROM shares GROUP BY ALL
