SELECT column_name, value, count(*) AS rows FROM (
  SELECT 'status' AS column_name, status AS value FROM clean_tasks
  UNION ALL SELECT 'priority', priority FROM clean_tasks
  UNION ALL SELECT 'work_mode', work_mode FROM clean_tasks
) WHERE value IS NOT NULL GROUP BY column_name, value
