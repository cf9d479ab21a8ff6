SELECT 'parsed' AS table_name, source AS lane, count(*)::BIGINT AS rows_after, count(*)::BIGINT AS events FROM parsed GROUP BY source
UNION ALL
SELECT 'counts', lane, count(*)::BIGINT, sum(c)::BIGINT FROM counts GROUP BY lane
UNION ALL
SELECT 'lags', lane, count(*)::BIGINT, sum(c)::BIGINT FROM lag_hist GROUP BY lane
