WITH c AS (
  SELECT seq, lower(coalesce(status, '')) AS s,
         CASE lower(regexp_replace(priority, '^\s+|\s+$', '', 'g'))
              WHEN 'critical' THEN 100.0 WHEN 'high' THEN 75.0 WHEN 'medium' THEN 50.0 WHEN 'low' THEN 25.0
              ELSE 50.0 END::DOUBLE AS base
  FROM clean_tasks
), k AS (
  SELECT seq, base,
         CASE WHEN s LIKE '%complet%' OR s LIKE '%done%' OR s LIKE '%finish%' OR s LIKE '%closed%' THEN 'completed'
              WHEN s LIKE '%progress%' OR s LIKE '%ongoing%' OR s LIKE '%working%' OR s LIKE '%active%' OR s LIKE '%started%' THEN 'in_progress'
              ELSE 'pending' END AS status_class
  FROM c
)
SELECT seq, status_class,
       round_even((base * CASE status_class WHEN 'completed' THEN 1.0 WHEN 'in_progress' THEN 0.65 ELSE 0.30 END::DOUBLE) * 100, 0) / 100 AS task_score
FROM k
