SELECT seq, report_date, name, project, title, status, support_request
FROM clean_tasks
WHERE coalesce(regexp_matches(CAST(report_date AS VARCHAR), 'block|urgent|waiting', 'i'), false)
   OR coalesce(regexp_matches(work_mode, 'block|urgent|waiting', 'i'), false)
   OR coalesce(regexp_matches(emp_id, 'block|urgent|waiting', 'i'), false)
   OR coalesce(regexp_matches(name, 'block|urgent|waiting', 'i'), false)
   OR coalesce(regexp_matches(project, 'block|urgent|waiting', 'i'), false)
   OR coalesce(regexp_matches(title, 'block|urgent|waiting', 'i'), false)
   OR coalesce(regexp_matches(assigned_by, 'block|urgent|waiting', 'i'), false)
   OR coalesce(regexp_matches(priority, 'block|urgent|waiting', 'i'), false)
   OR coalesce(regexp_matches(status, 'block|urgent|waiting', 'i'), false)
   OR coalesce(regexp_matches(next_plan, 'block|urgent|waiting', 'i'), false)
   OR coalesce(regexp_matches(support_request, 'block|urgent|waiting', 'i'), false)
   OR coalesce(regexp_matches(availability, 'block|urgent|waiting', 'i'), false)
   OR coalesce(regexp_matches(CAST(effort_hours AS VARCHAR), 'block|urgent|waiting', 'i'), false)
   OR coalesce(regexp_matches(CAST(performance AS VARCHAR), 'block|urgent|waiting', 'i'), false)
