WITH n AS (
  SELECT regexp_replace(name, '^\s+|\s+$', '', 'g') AS name, status, priority, work_mode FROM clean_tasks
), u AS (
  SELECT name, 'status' AS column_name, status AS value FROM n WHERE name <> ''
  UNION ALL SELECT name, 'priority', priority FROM n WHERE name <> ''
  UNION ALL SELECT name, 'work_mode', work_mode FROM n WHERE name <> ''
)
SELECT name, column_name, value, count(*) AS rows FROM u WHERE value IS NOT NULL GROUP BY name, column_name, value
