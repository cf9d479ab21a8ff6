placed AS (
    SELECT p.*, d.service FROM parsed p JOIN dims d USING (topic, kafka_partition, kafka_offset) WHERE d.service <> ''
),
marked AS (
    SELECT *, CASE WHEN ts_event <= lag(ts_event) OVER w + INTERVAL 30 MINUTE THEN 0 ELSE 1 END AS begins
    FROM placed WHERE lower(event_type) = 'alert'
    WINDOW w AS (PARTITION BY service ORDER BY ts_event, topic, kafka_partition, kafka_offset)
),
numbered AS (
    SELECT *, sum(begins) OVER (PARTITION BY service ORDER BY ts_event, topic, kafka_partition, kafka_offset) AS episode FROM marked
),
episodes AS (
    SELECT service, episode, min(ts_event) AS started, max(ts_event) AS ended, count(*) AS alerts, count(DISTINCT (ns, event_id)) AS entities
    FROM numbered GROUP BY service, episode
)
SELECT service, started, ended, alerts::BIGINT AS alerts, entities::BIGINT AS entities,
    (SELECT count(*) FROM placed i WHERE i.event_type = 'incident' AND i.op = 'c' AND i.service = e.service
        AND i.ts_event BETWEEN e.started AND e.ended + INTERVAL 30 MINUTE)::BIGINT AS incidents
FROM episodes e
