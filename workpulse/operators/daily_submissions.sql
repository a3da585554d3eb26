SELECT report_date, count(*) AS rows FROM clean_tasks WHERE report_date IS NOT NULL GROUP BY report_date
