WITH g AS (
  SELECT emp_id, report_date, count(*) AS tasks,
         CAST(sum(CASE priority WHEN 'Low' THEN 1 WHEN 'Medium' THEN 2 WHEN 'High' THEN 3 WHEN 'Critical' THEN 4 ELSE 1 END) AS BIGINT) AS total_weight,
         sum(effort_hours) AS total_effort
  FROM clean_tasks GROUP BY emp_id, report_date
)
SELECT emp_id, report_date, tasks, total_weight, total_effort,
       CASE WHEN total_effort = 0 THEN 0.0
            ELSE least(round_even(((total_weight::DOUBLE / total_effort) * 100) * 100, 0) / 100, 100.0) END AS performance
FROM g
