WITH k AS (
  SELECT *, nullif(lower(regexp_replace(name, '^\s+|\s+$', '', 'g')), '') AS name_key FROM clean_tasks
), r AS (
  SELECT *, row_number() OVER (PARTITION BY name_key ORDER BY report_date IS NOT NULL DESC, report_date DESC, seq DESC) AS rn
  FROM k WHERE name_key IS NOT NULL
)
SELECT name_key, report_date AS latest_date, performance AS latest_performance FROM r WHERE rn = 1
