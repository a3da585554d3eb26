SELECT seq, report_date, emp_id, name, project, title, priority, status, availability, effort_hours, performance
FROM clean_tasks
WHERE report_date BETWEEN DATE '2024-03-15' - 7 AND DATE '2024-03-15'
