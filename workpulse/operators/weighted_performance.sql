WITH c AS (
  SELECT nullif(lower(regexp_replace(name, '^\s+|\s+$', '', 'g')), '') AS name_key, lower(coalesce(status, '')) AS s,
         CASE lower(regexp_replace(priority, '^\s+|\s+$', '', 'g'))
              WHEN 'critical' THEN 100.0 WHEN 'high' THEN 75.0 WHEN 'medium' THEN 50.0 WHEN 'low' THEN 25.0
              ELSE 50.0 END::DOUBLE AS w
  FROM clean_tasks
), k AS (
  SELECT name_key, w,
         CASE WHEN s LIKE '%complet%' OR s LIKE '%done%' OR s LIKE '%finish%' OR s LIKE '%closed%' THEN 'completed'
              WHEN s LIKE '%progress%' OR s LIKE '%ongoing%' OR s LIKE '%working%' OR s LIKE '%active%' OR s LIKE '%started%' THEN 'in_progress'
              ELSE 'pending' END AS cls
  FROM c WHERE name_key IS NOT NULL
), g AS (
  SELECT name_key,
         count(*) FILTER (WHERE cls = 'completed') AS completed,
         count(*) FILTER (WHERE cls = 'in_progress') AS in_progress,
         count(*) FILTER (WHERE cls = 'pending') AS pending,
         sum(w * CASE cls WHEN 'completed' THEN 1.0 WHEN 'in_progress' THEN 0.5 ELSE 0.3 END::DOUBLE) AS wm,
         sum(w) AS w
  FROM k GROUP BY name_key
)
SELECT name_key, completed, in_progress, pending,
       CASE WHEN completed = 0 AND in_progress = 0
            THEN greatest(round_even(((wm / w) * 100) * 100, 0) / 100, 30.0)
            ELSE round_even(((wm / w) * 100) * 100, 0) / 100 END AS score
FROM g
