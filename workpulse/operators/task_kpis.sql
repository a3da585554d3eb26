SELECT count(*) AS total_rows,
       count(*) FILTER (WHERE report_date = DATE '2024-03-15') AS rows_today,
       count(DISTINCT name) AS distinct_names,
       count(*) FILTER (WHERE status = 'Completed') AS completed,
       round_even((CAST(sum(CAST(performance AS DECIMAL(38,12))) AS DOUBLE) / count(performance)) * 100, 0) / 100 AS mean_performance,
       count(*) FILTER (WHERE availability = 'Fully Busy') AS fully_busy,
       count(*) FILTER (WHERE availability = 'Partially Busy') AS partially_busy,
       count(*) FILTER (WHERE availability = 'Underutilized') AS underutilized
FROM clean_tasks
