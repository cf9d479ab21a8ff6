SELECT lane, reject_reason AS reason, count(*)::BIGINT AS rejects, min(ts_ingest) AS first_seen
FROM classified WHERE reject_reason IS NOT NULL GROUP BY ALL
