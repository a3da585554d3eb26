SELECT name, (CAST(sum(CAST(performance AS DECIMAL(38,12))) AS DOUBLE) / count(performance)) AS mean_performance,
       coalesce(arg_max(availability, (report_date IS NOT NULL, report_date, seq)) FILTER (WHERE availability IS NOT NULL), 'Unknown') AS latest_availability
FROM clean_tasks WHERE name IS NOT NULL GROUP BY name
