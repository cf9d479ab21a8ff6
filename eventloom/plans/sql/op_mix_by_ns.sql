SELECT ns, op, count(*)::BIGINT AS c FROM parsed GROUP BY ALL ORDER BY c DESC, ns, op
