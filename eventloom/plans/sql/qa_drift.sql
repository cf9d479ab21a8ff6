per_lane AS (
    SELECT lane,
        coalesce(sum(c) FILTER (WHERE t_min >= (SELECT as_of FROM watermark) - INTERVAL 7 DAY
                                 AND t_min < (SELECT as_of FROM watermark)), 0) AS cur,
        coalesce(sum(c) FILTER (WHERE t_min >= (SELECT as_of FROM watermark) - INTERVAL 14 DAY
                                 AND t_min < (SELECT as_of FROM watermark) - INTERVAL 7 DAY), 0) AS prev
    FROM counts GROUP BY lane
)
SELECT 'drift' AS "check", lane AS subject,
    CASE WHEN prev <> 0 THEN cur / prev - 1 END::DOUBLE AS observed,
    0.5::DOUBLE AS threshold, coalesce(abs(observed) <= 0.5, false) AS passed
FROM per_lane
