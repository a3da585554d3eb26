SELECT emp_id, name FROM roster r
WHERE NOT EXISTS (SELECT 1 FROM clean_checkins c WHERE c.day = DATE '2024-03-15' AND c.emp_id = upper(r.emp_id))
