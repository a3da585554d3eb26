-- The employee dimension: staff without the demo accounts and without password hashes.
SELECT emp_id, name, email, department, role, position
FROM staff
WHERE emp_id NOT IN ('EMP001', 'EMP002', 'EMP003', 'EMP004', 'EMP005')
