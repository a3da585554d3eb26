WITH k AS (
  SELECT *, CASE WHEN coalesce(regexp_replace(email, '^\s+|\s+$', '', 'g'), '') = '' THEN emp_id ELSE lower(email) END AS email_key
  FROM roster WHERE NOT coalesce(lower(role) = 'admin', false)
)
SELECT email_key, emp_id, name, email, department, role FROM (
  SELECT *, row_number() OVER (PARTITION BY email_key ORDER BY position DESC) AS rn FROM k
) WHERE rn = 1
