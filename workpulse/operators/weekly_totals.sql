WITH w AS (SELECT * FROM clean_tasks WHERE report_date BETWEEN DATE '2024-03-15' - 6 AND DATE '2024-03-15'),
g AS (SELECT count(*) AS total, count(*) FILTER (WHERE status = 'Completed') AS completed,
             (CAST(sum(CAST(performance AS DECIMAL(38,12))) AS DOUBLE) / count(performance)) AS mean, sum(effort_hours) AS effort FROM w)
SELECT total, completed,
       CASE WHEN total = 0 THEN 0.0 ELSE round_even(((completed::DOUBLE / total) * 100) * 100, 0) / 100 END AS completion_rate,
       round_even(mean * 100, 0) / 100 AS mean_performance,
       round_even(coalesce(effort, 0.0) * 10, 0) / 10 AS total_effort
FROM g
