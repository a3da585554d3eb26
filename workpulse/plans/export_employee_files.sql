WITH n AS (
  SELECT name, min(seq) AS first_seq, count(*) AS rows FROM clean_tasks WHERE name IS NOT NULL GROUP BY name
), b AS (
  SELECT *, CASE WHEN trim(regexp_replace(name, '[^A-Za-z0-9_\- ]', '', 'g')) = '' THEN 'employee'
                 ELSE trim(regexp_replace(name, '[^A-Za-z0-9_\- ]', '', 'g')) END AS base FROM n
), r AS (
  SELECT *, row_number() OVER (PARTITION BY base ORDER BY first_seq) AS k FROM b
)
SELECT name, CASE WHEN k = 1 THEN base ELSE base || ' ' || CAST(k AS VARCHAR) END AS file_label, rows FROM r
