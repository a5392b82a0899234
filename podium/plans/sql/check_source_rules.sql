SELECT check_name, CAST(failures AS BIGINT) AS failures, 'warn' AS severity,
       CASE WHEN failures = 0 THEN 'pass' ELSE 'warn' END AS status
FROM (
    SELECT 'medalist_name_not_null' AS check_name, count(*) FILTER (WHERE medalist_name IS NULL) AS failures FROM medal_feed
    UNION ALL SELECT 'medal_not_null', count(*) FILTER (WHERE medal IS NULL) FROM medal_feed
    UNION ALL SELECT 'medal_accepted_values', count(DISTINCT medal) FILTER (WHERE medal NOT IN ('gold', 'silver', 'bronze')) FROM medal_feed
)
