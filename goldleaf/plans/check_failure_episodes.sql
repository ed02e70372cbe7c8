WITH results AS (
  SELECT layer, table_name, check_name, run_id, bool_or(NOT passed) AS failed,
         min(logged_at) AS logged, max(violations) AS violations
  FROM check_log GROUP BY ALL
), numbered AS (
  SELECT *, row_number() OVER (PARTITION BY layer, table_name, check_name ORDER BY logged, run_id) AS n
  FROM results
), starts AS (
  SELECT a.* FROM numbered a LEFT JOIN numbered b
    ON (a.layer, a.table_name, a.check_name) = (b.layer, b.table_name, b.check_name) AND b.n = a.n - 1
  WHERE a.failed AND (b.n IS NULL OR NOT b.failed)
), spans AS (
  SELECT s.*, (SELECT min(p.n) FROM numbered p WHERE NOT p.failed AND p.n > s.n
               AND (p.layer, p.table_name, p.check_name) = (s.layer, s.table_name, s.check_name)) AS fixed
  FROM starts s
)
SELECT s.layer, s.table_name, s.check_name, s.run_id, s.logged, count(*), any_value(f.run_id), any_value(f.logged),
       max(r.violations)
FROM spans s
JOIN numbered r ON (r.layer, r.table_name, r.check_name) = (s.layer, s.table_name, s.check_name)
  AND r.n >= s.n AND (s.fixed IS NULL OR r.n < s.fixed)
LEFT JOIN numbered f ON (f.layer, f.table_name, f.check_name) = (s.layer, s.table_name, s.check_name)
  AND f.n = s.fixed
GROUP BY s.layer, s.table_name, s.check_name, s.run_id, s.logged
