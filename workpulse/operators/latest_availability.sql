WITH k AS (
  SELECT *, nullif(lower(regexp_replace(name, '^\s+|\s+$', '', 'g')), '') AS name_key FROM clean_tasks
)
SELECT name_key,
       coalesce(arg_max(availability, (report_date IS NOT NULL, report_date, seq)) FILTER (WHERE availability IS NOT NULL), 'Unknown') AS by_date,
       coalesce(arg_max(availability, seq) FILTER (WHERE availability IS NOT NULL), 'Unknown') AS by_arrival
FROM k WHERE name_key IS NOT NULL GROUP BY name_key
