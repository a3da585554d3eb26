WITH last AS (
  SELECT emp_id, day, arg_max(status, line_no) AS mode FROM clean_checkins GROUP BY emp_id, day
)
SELECT t.seq,
       CASE WHEN coalesce(regexp_replace(t.work_mode, '^\s+|\s+$', '', 'g') <> '', false) THEN t.work_mode
            ELSE coalesce(l.mode, '') END AS work_mode
FROM clean_tasks t LEFT JOIN last l ON t.emp_id = l.emp_id AND t.report_date = l.day
