WITH c AS (
  SELECT *,
    report_date IS NULL OR emp_id IS NULL
    OR coalesce(regexp_replace(name, '^\s+|\s+$', '', 'g'), '') = ''
    OR coalesce(regexp_replace(next_plan, '^\s+|\s+$', '', 'g'), '') = ''
    OR coalesce(regexp_replace(project, '^\s+|\s+$', '', 'g'), '') = ''
    OR coalesce(regexp_replace(title, '^\s+|\s+$', '', 'g'), '') = ''
    OR coalesce(regexp_replace(assigned_by, '^\s+|\s+$', '', 'g'), '') = ''
    OR coalesce(regexp_replace(priority, '^\s+|\s+$', '', 'g'), '') = ''
    OR coalesce(regexp_replace(status, '^\s+|\s+$', '', 'g'), '') = ''
    OR NOT coalesce(effort_hours > 0, false) AS bad_row
  FROM clean_tasks
), v AS (
  SELECT emp_id, report_date, bool_or(bad_row) AS bad FROM c GROUP BY emp_id, report_date
), acc AS (
  SELECT c.* FROM c JOIN v ON c.emp_id IS NOT DISTINCT FROM v.emp_id AND c.report_date IS NOT DISTINCT FROM v.report_date
  WHERE NOT v.bad
), last AS (
  SELECT emp_id, day, arg_max(status, line_no) AS mode FROM clean_checkins GROUP BY emp_id, day
), rp AS (
  SELECT emp_id, report_date,
         CAST(sum(CASE priority WHEN 'Low' THEN 1 WHEN 'Medium' THEN 2 WHEN 'High' THEN 3 WHEN 'Critical' THEN 4 ELSE 1 END) AS BIGINT) AS tw,
         sum(effort_hours) AS te
  FROM acc GROUP BY emp_id, report_date
)
SELECT a.seq, a.emp_id, a.report_date,
       CASE WHEN coalesce(regexp_replace(a.work_mode, '^\s+|\s+$', '', 'g') <> '', false) THEN a.work_mode
            ELSE coalesce(l.mode, '') END AS work_mode,
       a.priority, a.status, a.effort_hours,
       CASE WHEN rp.te = 0 THEN 0.0 ELSE least(round_even(((rp.tw::DOUBLE / rp.te) * 100) * 100, 0) / 100, 100.0) END AS performance
FROM acc a
JOIN rp ON a.emp_id = rp.emp_id AND a.report_date = rp.report_date
LEFT JOIN last l ON a.emp_id = l.emp_id AND a.report_date = l.day
