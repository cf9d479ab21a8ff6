ranked AS (
    SELECT ns, event_type, op, status, (asof_ts AT TIME ZONE 'UTC') AS asof_ts, surprisal::DOUBLE AS surprisal,
        row_number() OVER (PARTITION BY ns, event_type, op, status ORDER BY asof_ts DESC, surprisal DESC) AS rn
    FROM score_versions
)
SELECT ns, event_type, op, status, asof_ts, surprisal FROM ranked WHERE rn = 1
