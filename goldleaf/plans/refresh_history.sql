WITH failed AS (
  SELECT run_id, layer, table_name, check_name, bool_or(NOT passed) AS failed,
         split_part(check_name, ':', 1) IN ('between', 'calculated', 'revenue_vs_silver', 'orders_eq_silver') AS mild
  FROM check_log GROUP BY ALL
), verdicts AS (
  SELECT run_id, layer, CASE WHEN bool_or(failed AND NOT mild) THEN 'halt'
                             WHEN bool_or(failed) THEN 'investigate' ELSE 'promote' END AS verdict
  FROM failed GROUP BY ALL
), last AS (
  SELECT * FROM publish_log
  QUALIFY row_number() OVER (PARTITION BY run_id, layer, table_name
                             ORDER BY published_at DESC, row_count DESC NULLS LAST) = 1
)
SELECT l.run_id, l.layer, l.table_name, v.verdict, l.published_at, l.row_count
FROM last l LEFT JOIN verdicts v USING (run_id, layer)
UNION ALL
SELECT v.run_id, v.layer, NULL, v.verdict, NULL, NULL
FROM verdicts v WHERE NOT EXISTS (SELECT 1 FROM last l WHERE (l.run_id, l.layer) = (v.run_id, v.layer))
