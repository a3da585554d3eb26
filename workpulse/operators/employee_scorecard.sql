WITH k AS (
  SELECT *, nullif(lower(regexp_replace(name, '^\s+|\s+$', '', 'g')), '') AS name_key FROM clean_tasks
), base AS (SELECT * FROM k WHERE name_key IS NOT NULL),
g AS (
  SELECT name_key, count(*) AS total,
         count(*) FILTER (WHERE lower(status) LIKE '%complet%') AS completed,
         round_even((CAST(sum(CAST(performance AS DECIMAL(38,12))) AS DOUBLE) / count(performance)) * 100, 0) / 100 AS mean,
         arg_max(performance, (report_date IS NOT NULL, report_date, seq)) AS latest,
         max(report_date) AS last_date,
         arg_max(availability, seq) FILTER (WHERE availability IS NOT NULL) AS availability
  FROM base GROUP BY name_key
), p AS (
  SELECT name_key, project, count(*) AS n FROM base WHERE project IS NOT NULL GROUP BY name_key, project
), mp AS (
  SELECT name_key, project FROM (
    SELECT *, row_number() OVER (PARTITION BY name_key ORDER BY n DESC, project) AS rn FROM p) WHERE rn = 1
)
SELECT g.name_key, total, completed, total - completed AS pending,
       CASE WHEN total = 0 THEN 0.0 ELSE round_even(((completed::DOUBLE / total) * 100) * 10, 0) / 10 END AS completion_rate,
       mean AS mean_performance,
       round_even(latest * 100, 0) / 100 AS latest_performance,
       last_date,
       round_even(mean * 10, 0) / 10 AS productivity,
       round_even(least(mean * 1.1::DOUBLE, 100.0) * 10, 0) / 10 AS quality,
       round_even(least(mean * 0.95::DOUBLE, 100.0) * 10, 0) / 10 AS efficiency,
       coalesce(availability, 'Unknown') AS availability,
       coalesce(mp.project, 'Multiple Projects') AS project
FROM g LEFT JOIN mp ON g.name_key = mp.name_key
