WITH latest AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY emp_id ORDER BY ts DESC, line_no ASC) AS rn
    FROM clean_checkins WHERE day = DATE '2024-03-15') WHERE rn = 1
), look AS (
  SELECT rkey, name AS r_name, department AS r_department, role AS r_role FROM (
    SELECT *, upper(regexp_replace(emp_id, '^\s+|\s+$', '', 'g')) AS rkey,
           row_number() OVER (PARTITION BY upper(regexp_replace(emp_id, '^\s+|\s+$', '', 'g')) ORDER BY position) AS rn
    FROM roster) WHERE rn = 1
),
n AS (SELECT count(*) AS checked_in, count(*) FILTER (WHERE status IN ('WFO', 'WFH', 'On Leave')) AS known FROM latest),
p AS (
  SELECT *, regexp_replace(check_in_time, '^\s+|\s+$', '', 'g') AS t FROM latest
), q AS (
  SELECT *, regexp_matches(t, '^\d{4}-\d{2}-\d{2}[T ](\d{2}):(\d{2})(:(\d{2})(\.\d+)?)?([Zz]|[+-]\d{2}:?\d{2})?$') AS iso,
         TRY_CAST(regexp_extract(t, '^\d{4}-\d{2}-\d{2}[T ](\d{2}):(\d{2})', 1) AS INTEGER) AS h,
         TRY_CAST(regexp_extract(t, '^\d{4}-\d{2}-\d{2}[T ](\d{2}):(\d{2})', 2) AS INTEGER) AS m
  FROM p
)
SELECT q.emp_id,
       CASE WHEN rkey IS NULL THEN q.emp_id ELSE r_name END AS name,
       CASE WHEN rkey IS NULL THEN '' ELSE r_department END AS department,
       CASE WHEN rkey IS NULL THEN '' ELSE r_role END AS role,
       status,
       CASE WHEN check_in_time IS NULL THEN 'N/A'
            WHEN iso AND h <= 23 AND m <= 59
            THEN printf('%02d:%02d %s', CASE WHEN h % 12 = 0 THEN 12 ELSE h % 12 END, m, CASE WHEN h < 12 THEN 'AM' ELSE 'PM' END)
            ELSE check_in_time END AS shown_time,
       notes, checked_in,
       CASE WHEN checked_in = 0 THEN 0.0 ELSE round_even(((known::DOUBLE / checked_in) * 100) * 10, 0) / 10 END AS rate
FROM q LEFT JOIN look ON q.emp_id = look.rkey, n
