-- Sign-off checklist items per run and layer.
WITH checks AS (
    SELECT run_id, layer, table_name, check_name, bool_or(NOT passed) AS failed
    FROM check_log GROUP BY run_id, layer, table_name, check_name
),
states AS (
    SELECT run_id, layer,
           coalesce(count(*) FILTER (WHERE starts_with(check_name, 'row_count')) > 0 AND count(*) FILTER (WHERE starts_with(check_name, 'row_count') AND failed) = 0, false) AS row_count,
           coalesce(count(*) FILTER (WHERE starts_with(check_name, 'not_null')) > 0 AND count(*) FILTER (WHERE starts_with(check_name, 'not_null') AND failed) = 0, false) AS null_check,
           coalesce(count(*) FILTER (WHERE starts_with(check_name, 'unique')) > 0 AND count(*) FILTER (WHERE starts_with(check_name, 'unique') AND failed) = 0, false) AS duplicate_check,
           coalesce(count(*) FILTER (WHERE starts_with(check_name, 'references')) > 0 AND count(*) FILTER (WHERE starts_with(check_name, 'references') AND failed) = 0, false) AS referential_integrity,
           coalesce(count(*) FILTER (WHERE check_name IN ('columns', 'schema')) > 0 AND count(*) FILTER (WHERE check_name IN ('columns', 'schema') AND failed) = 0, false) AS schema_enforcement,
           count(*) > 0 AND count(*) FILTER (WHERE failed) = 0 AS exception_log_cleared
    FROM checks GROUP BY run_id, layer
),
approvals AS (
    SELECT DISTINCT run_id, layer, item FROM signoff
    WHERE lower(trim(decision)) = 'approved' AND approver IS NOT NULL AND signed_at IS NOT NULL
),
grid AS (
    SELECT r.run_id, l.layer, i.item
    FROM (SELECT DISTINCT run_id FROM check_log) r,
         (VALUES ('Bronze'), ('Silver'), ('Gold')) l(layer),
         (VALUES ('row_count'), ('null_check'), ('duplicate_check'), ('referential_integrity'),
                 ('schema_enforcement'), ('exception_log_cleared'), ('signoff_recorded')) i(item)
)
SELECT g.run_id, g.layer, g.item,
       CASE g.item
           WHEN 'row_count' THEN coalesce(s.row_count, false)
           WHEN 'null_check' THEN coalesce(s.null_check, false)
           WHEN 'duplicate_check' THEN coalesce(s.duplicate_check, false)
           WHEN 'referential_integrity' THEN coalesce(s.referential_integrity, false)
           WHEN 'schema_enforcement' THEN coalesce(s.schema_enforcement, false)
           WHEN 'exception_log_cleared' THEN coalesce(s.exception_log_cleared, false)
           ELSE a.item IS NOT NULL END AS satisfied
FROM grid g
LEFT JOIN states s ON g.run_id = s.run_id AND g.layer = s.layer
LEFT JOIN approvals a ON g.run_id = a.run_id AND g.layer = a.layer AND g.item = a.item
