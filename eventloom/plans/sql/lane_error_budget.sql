delays AS (
    SELECT source AS lane, date_trunc('hour', ts_ingest) AS t_hour, epoch_ms(ts_ingest) - epoch_ms(ts_event) AS lag
    FROM parsed WHERE epoch_ms(ts_ingest) >= epoch_ms(ts_event)
),
hours AS (
    SELECT lane, unnest(generate_series(min(t_hour), max(t_hour), INTERVAL 1 HOUR)) AS t_hour FROM delays GROUP BY lane
),
sums AS (
    SELECT lane, t_hour, count(lag) AS events, count(*) FILTER (lag >= 30000) AS slow FROM hours LEFT JOIN delays USING (lane, t_hour) GROUP BY ALL
)
SELECT lane, t_hour, events, slow,
    sum(slow) OVER day / nullif(sum(events) OVER day, 0) / (1 - 0.95::DOUBLE) AS burn_rate,
    1 - sum(slow) OVER month / nullif(sum(events) OVER month, 0) / (1 - 0.95::DOUBLE) AS budget_left
FROM sums
WINDOW day AS (PARTITION BY lane ORDER BY t_hour RANGE BETWEEN INTERVAL 23 HOUR PRECEDING AND CURRENT ROW),
    month AS (PARTITION BY lane ORDER BY t_hour RANGE BETWEEN INTERVAL 719 HOUR PRECEDING AND CURRENT ROW)
