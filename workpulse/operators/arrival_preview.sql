SELECT seq, report_date, emp_id, name, project, title, status, performance
FROM clean_tasks ORDER BY seq LIMIT 50
