SELECT seq, coalesce(strftime(report_date, '%Y-%m-%d'), 'N/A') AS date_text, project, title, priority, status, performance
FROM clean_tasks
WHERE lower(regexp_replace(name, '^\s+|\s+$', '', 'g')) = lower('Oriel Tamsk')
