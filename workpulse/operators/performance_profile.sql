WITH people AS (
  SELECT emp_id, position, upper(emp_id) AS rid, nullif(lower(regexp_replace(name, '^\s+|\s+$', '', 'g')), '') AS rname FROM roster
), t AS (
  SELECT *, nullif(lower(regexp_replace(name, '^\s+|\s+$', '', 'g')), '') AS tname FROM clean_tasks
), res AS (
  SELECT p.emp_id, t.seq, 'id' AS via FROM people p JOIN t ON p.rid = t.emp_id
  UNION ALL
  SELECT p.emp_id, t.seq, 'name' AS via FROM people p JOIN t ON p.rname = t.tname
  WHERE NOT EXISTS (SELECT 1 FROM clean_tasks x WHERE x.emp_id = p.rid)
), m AS (
  SELECT r.emp_id, t.* EXCLUDE (emp_id) FROM res r JOIN clean_tasks t ON r.seq = t.seq
), g AS (
  SELECT emp_id, count(*) AS total,
         count(*) FILTER (WHERE status = 'Completed') AS completed,
         count(*) FILTER (WHERE status = 'In Progress') AS in_progress,
         count(*) FILTER (WHERE status = 'Pending') AS pending,
         round_even((CAST(sum(CAST(performance AS DECIMAL(38,12))) AS DOUBLE) / count(performance)) * 100, 0) / 100 AS mean,
         arg_max(performance, (report_date IS NOT NULL, report_date, seq)) AS latest_performance,
         arg_max_null(project, (report_date IS NOT NULL, report_date, seq)) AS latest_project,
         min(report_date) AS first_date, max(report_date) AS last_date,
         round_even((CAST(sum(CAST(performance AS DECIMAL(38,12))) FILTER (WHERE report_date BETWEEN DATE '2024-03-15' - 7 AND DATE '2024-03-15') AS DOUBLE) / count(performance) FILTER (WHERE report_date BETWEEN DATE '2024-03-15' - 7 AND DATE '2024-03-15')) * 100, 0) / 100 AS weekly_mean,
         arg_max(availability, seq) FILTER (WHERE availability IS NOT NULL) AS availability
  FROM m GROUP BY emp_id
), prof AS (
  SELECT emp_id, total, completed, in_progress, pending,
         CASE WHEN total = 0 THEN 0.0 ELSE round_even(((completed::DOUBLE / total) * 100) * 10, 0) / 10 END AS completion_rate,
         mean AS mean_performance, latest_performance,
         round_even(mean * 10, 0) / 10 AS productivity,
         round_even(least(mean * 1.1::DOUBLE, 100.0) * 10, 0) / 10 AS quality,
         round_even(least(mean * 0.95::DOUBLE, 100.0) * 10, 0) / 10 AS efficiency,
         first_date, last_date, latest_project, weekly_mean,
         coalesce(availability, 'Unknown') AS availability
  FROM g
)
SELECT * FROM prof
