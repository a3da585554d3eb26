SELECT emp_id FROM roster r
WHERE EXISTS (SELECT 1 FROM checkins c WHERE CAST(c.ts AS DATE) = DATE '2024-03-15' AND c.emp_id = r.emp_id)
