-- Promotion verdict per run and layer from the logged checks.
WITH checks AS (
    SELECT run_id, layer, table_name, check_name, bool_or(NOT passed) AS failed
    FROM check_log GROUP BY run_id, layer, table_name, check_name
)
SELECT run_id, layer,
       CASE WHEN count(*) FILTER (WHERE failed AND split_part(check_name, ':', 1)
                  NOT IN ('between', 'calculated', 'revenue_vs_silver', 'orders_eq_silver')) > 0 THEN 'halt'
            WHEN count(*) FILTER (WHERE failed) > 0 THEN 'investigate'
            ELSE 'promote' END AS verdict,
       count(*) FILTER (WHERE failed) AS failed_checks
FROM checks GROUP BY run_id, layer
