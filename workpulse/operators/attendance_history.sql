SELECT line_no, emp_id,
       CAST(row_number() OVER (PARTITION BY emp_id ORDER BY ts DESC, line_no DESC) AS INTEGER) AS position,
       ts, status,
       CASE status WHEN 'WFO' THEN '🟢 Work From Office' WHEN 'WFH' THEN '🔵 Work From Home'
                   WHEN 'On Leave' THEN '⚪ On Leave' ELSE '⚫ No Status' END AS badge
FROM clean_checkins
WHERE ts >= TIMESTAMP '2024-03-15 18:00:00' - INTERVAL 30 DAY AND ts <= TIMESTAMP '2024-03-15 18:00:00'
