SELECT seq, 'OPS' AS project, 'Task' AS issue_type, coalesce(title, 'Untitled Task') AS summary,
       'Employee: ' || coalesce(name, 'Unknown') || chr(10) || 'Project: ' || coalesce(project, 'Unknown') || chr(10)
         || 'Date: ' || strftime(report_date, '%Y-%m-%d') || chr(10) || 'Priority: ' || coalesce(priority, 'None')
         || chr(10) || 'Status: ' || coalesce(status, 'None') AS description,
       CASE priority WHEN 'Low' THEN 'Low' WHEN 'Medium' THEN 'Medium' WHEN 'High' THEN 'High'
                     WHEN 'Critical' THEN 'Highest' ELSE 'Medium' END AS priority,
       ['daily-report', 'auto-created'] AS labels
FROM clean_tasks WHERE report_date BETWEEN DATE '2024-03-15' - 7 AND DATE '2024-03-15'
