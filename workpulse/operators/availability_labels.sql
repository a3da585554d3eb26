SELECT seq,
       CASE regexp_replace(availability, '^\s+|\s+$', '', 'g')
            WHEN 'Underutilized' THEN '🟢 Underutilized'
            WHEN 'Partially Busy' THEN '🟡 Partially Busy'
            WHEN 'Fully Busy' THEN '🔴 Fully Busy'
            ELSE '⚪ Unknown' END AS availability_label
FROM clean_tasks
