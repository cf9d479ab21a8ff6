SELECT t_min AS time, event_type, sum(c)::BIGINT AS c FROM counts GROUP BY ALL ORDER BY time, event_type
