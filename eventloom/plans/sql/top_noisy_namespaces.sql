SELECT ns, sum(c)::BIGINT AS events_24h
FROM counts
WHERE t_min >= (SELECT as_of FROM watermark) - INTERVAL 24 HOUR
GROUP BY ns
ORDER BY events_24h DESC, ns
LIMIT 10
