SELECT day,
       count(*) FILTER (WHERE status = 'WFO') AS wfo,
       count(*) FILTER (WHERE status = 'WFH') AS wfh,
       count(*) FILTER (WHERE status = 'On Leave') AS on_leave,
       count(*) FILTER (WHERE status IS NULL OR status NOT IN ('WFO', 'WFH', 'On Leave')) AS other
FROM clean_checkins WHERE day BETWEEN DATE '2024-03-15' - 14 AND DATE '2024-03-15'
GROUP BY day
