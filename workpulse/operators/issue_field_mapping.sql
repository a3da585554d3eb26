SELECT seq,
       CASE status WHEN 'Not Started' THEN 'To Do' WHEN 'In Progress' THEN 'In Progress' WHEN 'Completed' THEN 'Done'
                   WHEN 'On Hold' THEN 'On Hold' WHEN 'Blocked' THEN 'Blocked' WHEN 'Testing' THEN 'In Review'
                   WHEN 'Deployed' THEN 'Done' ELSE status END AS issue_status,
       CASE priority WHEN 'Low' THEN 'Low' WHEN 'Medium' THEN 'Medium' WHEN 'High' THEN 'High'
                     WHEN 'Critical' THEN 'Highest' ELSE 'Medium' END AS issue_priority
FROM clean_tasks
