-- Canonical check-ins: trimmed upper-case IDs, stripped status, blank check-in time as NULL.
SELECT
  line_no,
  upper(regexp_replace(emp_id, '^\s+|\s+$', '', 'g')) AS emp_id,
  regexp_replace(status, '^\s+|\s+$', '', 'g') AS status,
  ts,
  CAST(ts AS DATE) AS day,
  CASE WHEN regexp_replace(check_in_time, '^\s+|\s+$', '', 'g') <> '' THEN check_in_time END AS check_in_time,
  coalesce(notes, '') AS notes
FROM checkins
