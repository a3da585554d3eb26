WITH look AS (
  SELECT rkey, name AS r_name, department AS r_department, role AS r_role FROM (
    SELECT *, upper(regexp_replace(emp_id, '^\s+|\s+$', '', 'g')) AS rkey,
           row_number() OVER (PARTITION BY upper(regexp_replace(emp_id, '^\s+|\s+$', '', 'g')) ORDER BY position) AS rn
    FROM roster) WHERE rn = 1
)
SELECT line_no, emp_id,
       CASE WHEN rkey IS NULL THEN emp_id ELSE r_name END AS name,
       CASE WHEN rkey IS NULL THEN '' ELSE r_department END AS department,
       CASE WHEN rkey IS NULL THEN '' ELSE r_role END AS role,
       status, ts, day
FROM clean_checkins c LEFT JOIN look ON c.emp_id = look.rkey
