WITH k AS (
  SELECT *, CASE WHEN coalesce(regexp_replace(email, '^\s+|\s+$', '', 'g'), '') = '' THEN emp_id ELSE lower(email) END AS email_key
  FROM roster WHERE NOT coalesce(lower(role) = 'admin', false)
), rr AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY email_key ORDER BY position DESC) AS rn FROM k) WHERE rn = 1
)
SELECT emp_id, name, email, department, role FROM rr
WHERE NOT EXISTS (SELECT 1 FROM clean_tasks t WHERE t.report_date = DATE '2024-03-15' AND t.emp_id = upper(rr.emp_id))
