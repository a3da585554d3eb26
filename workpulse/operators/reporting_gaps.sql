WITH days AS (
  SELECT CAST(d AS DATE) AS day FROM generate_series(DATE '2024-02-15', DATE '2024-03-15', INTERVAL 1 DAY) t(d)
), due AS (
  SELECT day, row_number() OVER (ORDER BY day) AS n FROM days WHERE isodow(day) <= 6
), people AS (
  SELECT emp_id, name FROM roster WHERE coalesce(lower(role) <> 'admin', true)
  QUALIFY row_number() OVER (
    PARTITION BY CASE WHEN trim(coalesce(email, '')) = '' THEN emp_id ELSE lower(email) END ORDER BY position DESC) = 1
), filed AS (
  SELECT DISTINCT emp_id, report_date AS day FROM clean_tasks WHERE report_date BETWEEN DATE '2024-02-15' AND DATE '2024-03-15'
), grid AS (
  SELECT p.emp_id, due.n, filed.day IS NULL AS missed, exists(
           SELECT 1 FROM clean_checkins c WHERE c.emp_id = upper(p.emp_id) AND c.day = due.day AND c.status = 'On Leave') AS leave
  FROM people p CROSS JOIN due LEFT JOIN filed ON filed.emp_id = upper(p.emp_id) AND filed.day = due.day
), runs AS (
  SELECT emp_id, count(*) AS length, max(n) AS last FROM (
    SELECT emp_id, n, n - row_number() OVER (PARTITION BY emp_id ORDER BY n) AS run FROM grid WHERE missed)
  GROUP BY emp_id, run
)
SELECT p.emp_id, p.name, (SELECT count(*) FROM due) AS due,
       (SELECT count(*) FROM grid g WHERE g.emp_id = p.emp_id AND NOT missed) AS reported,
       (SELECT count(*) FROM grid g WHERE g.emp_id = p.emp_id AND missed) AS missed,
       (SELECT count(*) FROM grid g WHERE g.emp_id = p.emp_id AND missed AND leave) AS on_leave,
       coalesce((SELECT max(length) FROM runs r WHERE r.emp_id = p.emp_id), 0) AS longest_gap,
       coalesce((SELECT max(length) FROM runs r WHERE r.emp_id = p.emp_id AND last = (SELECT max(n) FROM due)), 0) AS open_gap,
       (SELECT max(day) FROM filed f WHERE f.emp_id = upper(p.emp_id)) AS last_report
FROM people p
