SELECT date_trunc('minute', ts_ingest) AS time, avg(epoch_ms(ts_ingest) - epoch_ms(ts_event)) AS avg_ms
FROM parsed GROUP BY 1 ORDER BY 1
