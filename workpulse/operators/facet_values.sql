WITH v AS (
  SELECT DISTINCT column_name, value FROM (
    SELECT 'name' AS column_name, nullif(regexp_replace(name, '^\s+|\s+$', '', 'g'), '') AS value FROM clean_tasks
    UNION ALL SELECT 'project', project FROM clean_tasks
    UNION ALL SELECT 'status', status FROM clean_tasks
    UNION ALL SELECT 'priority', priority FROM clean_tasks
  ) WHERE value IS NOT NULL
)
SELECT column_name, value, CAST(row_number() OVER (PARTITION BY column_name ORDER BY value) AS INTEGER) AS position
FROM v
