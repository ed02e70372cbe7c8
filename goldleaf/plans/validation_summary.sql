-- Passed, failed and total checks per run and layer, plus an overall row per run.
WITH checks AS (
    SELECT run_id, layer, table_name, check_name, bool_or(NOT passed) AS failed
    FROM check_log GROUP BY run_id, layer, table_name, check_name
)
SELECT run_id, layer, p AS passed, f AS failed, p + f AS total, CASE WHEN f = 0 THEN 'PASS' ELSE 'FAIL' END AS status
FROM (
    SELECT run_id, layer, count(*) FILTER (WHERE NOT failed) AS p, count(*) FILTER (WHERE failed) AS f
    FROM checks GROUP BY run_id, layer
    UNION ALL
    SELECT run_id, 'OVERALL', count(*) FILTER (WHERE NOT failed), count(*) FILTER (WHERE failed)
    FROM checks GROUP BY run_id) t
