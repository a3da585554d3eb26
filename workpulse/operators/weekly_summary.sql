WITH named AS (
  SELECT *, regexp_replace(name, '^\s+|\s+$', '', 'g') AS tname,
         coalesce(report_date BETWEEN DATE '2024-03-15' - 6 AND DATE '2024-03-15', false) AS in_week
  FROM clean_tasks
), base AS (SELECT * FROM named WHERE tname <> ''),
g AS (
  SELECT tname AS name,
         count(*) FILTER (WHERE in_week) AS tasks,
         count(*) FILTER (WHERE in_week AND status = 'Completed') AS completed,
         (CAST(sum(CAST(CASE WHEN in_week THEN performance END AS DECIMAL(38,12))) AS DOUBLE) / count(CASE WHEN in_week THEN performance END)) AS mean,
         sum(CASE WHEN in_week THEN effort_hours END) AS effort
  FROM base GROUP BY tname
), av AS (
  SELECT tname, availability, count(*) AS n, min(seq) AS s
  FROM base WHERE in_week AND availability IS NOT NULL GROUP BY tname, availability
), mode AS (
  SELECT tname, availability FROM (
    SELECT *, row_number() OVER (PARTITION BY tname ORDER BY n DESC, s) AS rn FROM av) WHERE rn = 1
)
SELECT g.name, tasks, completed, tasks - completed AS pending,
       CASE WHEN tasks = 0 THEN 0.0 ELSE round_even(((completed::DOUBLE / tasks) * 100) * 100, 0) / 100 END AS completion_rate,
       round_even(mean * 100, 0) / 100 AS mean_performance,
       round_even(coalesce(effort, 0.0) * 10, 0) / 10 AS effort,
       coalesce(mode.availability, 'Unknown') AS availability
FROM g LEFT JOIN mode ON g.name = mode.tname
