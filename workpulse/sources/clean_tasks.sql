-- Canonical tasks: stripped yyyy-mm-dd dates, trimmed upper-case IDs, 0.0 for missing measures.
SELECT
  seq,
  CASE WHEN regexp_matches(regexp_replace(report_date, '^\s+|\s+$', '', 'g'), '^\d{4}-\d{2}-\d{2}$')
       THEN CAST(try_strptime(regexp_replace(report_date, '^\s+|\s+$', '', 'g'), '%Y-%m-%d') AS DATE) END AS report_date,
  work_mode,
  upper(nullif(regexp_replace(emp_id, '^\s+|\s+$', '', 'g'), '')) AS emp_id,
  name, project, title, assigned_by, priority, status, next_plan, support_request, availability,
  coalesce(effort_hours, CAST(0 AS DOUBLE)) AS effort_hours,
  coalesce(performance, CAST(0 AS DOUBLE)) AS performance
FROM tasks
