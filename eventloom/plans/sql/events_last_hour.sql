SELECT coalesce(sum(c), 0)::BIGINT AS events_last_hour
FROM counts WHERE t_min >= (SELECT as_of FROM watermark) - INTERVAL 1 HOUR
