WITH read AS (
  SELECT form_id, upper(regexp_replace(emp_id, '^\s+|\s+$', '', 'g')) AS emp_id, CAST(submitted_at AS DATE) AS day,
         CASE choice WHEN 'Work from Home' THEN 'WFH' WHEN 'Work in Office' THEN 'WFO' WHEN 'On Leave' THEN 'On Leave'
                     ELSE 'No Status' END AS status,
         CASE WHEN device_time <> '' THEN device_time
              WHEN date_trunc('second', submitted_at) = submitted_at THEN strftime(submitted_at, '%Y-%m-%dT%H:%M:%S')
              ELSE strftime(submitted_at, '%Y-%m-%dT%H:%M:%S.%f') END AS check_in_time,
         coalesce(notes, '') AS notes
  FROM checkin_forms
)
SELECT form_id, emp_id, day,
       form_id = min(form_id) OVER (PARTITION BY emp_id, day)
         AND NOT EXISTS (SELECT 1 FROM clean_checkins c WHERE c.emp_id = read.emp_id AND c.day = read.day) AS accepted,
       status, check_in_time, notes
FROM read
