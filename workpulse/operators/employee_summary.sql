WITH named AS (
  SELECT *, regexp_replace(name, '^\s+|\s+$', '', 'g') AS tname FROM clean_tasks
), g AS (
  SELECT tname AS name, count(*) AS total,
         count(*) FILTER (WHERE status = 'Completed') AS completed,
         (CAST(sum(CAST(performance AS DECIMAL(38,12))) AS DOUBLE) / count(performance)) AS mean, max(report_date) AS last_date
  FROM named WHERE tname <> '' GROUP BY tname
)
SELECT name, total, completed, total - completed AS pending,
       CASE WHEN total = 0 THEN 0.0 ELSE round_even(((completed::DOUBLE / total) * 100) * 100, 0) / 100 END AS completion_rate,
       round_even(mean * 100, 0) / 100 AS mean_performance, last_date
FROM g
