WITH look AS (
  SELECT rkey, name AS r_name, department AS r_department, role AS r_role FROM (
    SELECT *, upper(regexp_replace(emp_id, '^\s+|\s+$', '', 'g')) AS rkey,
           row_number() OVER (PARTITION BY upper(regexp_replace(emp_id, '^\s+|\s+$', '', 'g')) ORDER BY position) AS rn
    FROM roster) WHERE rn = 1
),
e AS (
  SELECT c.emp_id, CASE WHEN rkey IS NULL THEN c.emp_id ELSE r_name END AS name, status
  FROM clean_checkins c LEFT JOIN look ON c.emp_id = look.rkey
  WHERE day BETWEEN DATE '2024-03-15' - 14 AND DATE '2024-03-15'
), g AS (
  SELECT emp_id, name,
         count(*) FILTER (WHERE status = 'WFO') AS wfo,
         count(*) FILTER (WHERE status = 'WFH') AS wfh,
         count(*) FILTER (WHERE status = 'On Leave') AS on_leave,
         count(*) AS total
  FROM e GROUP BY emp_id, name
)
SELECT emp_id, name, wfo, wfh, on_leave, wfo + wfh AS present, total,
       CASE WHEN total = 0 THEN 0.0 ELSE round_even(((CAST(wfo + wfh AS DOUBLE) / total) * 100) * 10, 0) / 10 END AS rate
FROM g
