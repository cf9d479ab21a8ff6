SELECT t_min AS time, ns, sum(c)::BIGINT AS c FROM counts GROUP BY ALL ORDER BY time, ns
