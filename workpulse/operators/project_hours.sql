WITH once AS (
  SELECT coalesce(lower(regexp_replace(project, '^\s+|\s+$', '', 'g')), '') AS project,
         CAST(date_trunc('month', report_date) AS DATE) AS month, emp_id, effort_hours
  FROM (SELECT DISTINCT * EXCLUDE seq FROM clean_tasks)
)
SELECT 'employee' AS level, project, month, emp_id, count(*) AS tasks, count(DISTINCT emp_id) AS employees, sum(effort_hours) AS hours
FROM once GROUP BY project, month, emp_id
UNION ALL
SELECT 'month', project, month, NULL, count(*), count(DISTINCT emp_id), sum(effort_hours) FROM once GROUP BY project, month
UNION ALL
SELECT 'project', project, NULL, NULL, count(*), count(DISTINCT emp_id), sum(effort_hours) FROM once GROUP BY project
