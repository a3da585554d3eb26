SELECT emp_id, day, line_no, status, ts, check_in_time FROM (
  SELECT *, row_number() OVER (PARTITION BY emp_id, day ORDER BY line_no) AS rn FROM clean_checkins
) WHERE rn = 1
