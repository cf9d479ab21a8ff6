SELECT t_min AS time, lane, sum(c)::BIGINT AS c FROM counts GROUP BY ALL ORDER BY time, lane
