SELECT date_trunc('hour', t_min) AS t, ns, event_type, op, lane, sum(c)::BIGINT AS c FROM counts GROUP BY ALL
