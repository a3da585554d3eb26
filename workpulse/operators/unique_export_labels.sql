WITH named AS (
  SELECT regexp_replace(name, '^\s+|\s+$', '', 'g') AS tname, seq FROM clean_tasks
), n AS (
  SELECT tname AS name, min(seq) AS first_seq FROM named WHERE tname <> '' GROUP BY tname
), b AS (
  SELECT name, first_seq,
         substring(CASE WHEN regexp_replace(regexp_replace(name, '[\\/*?:\[\]]', '_', 'g'), '^\s+|\s+$', '', 'g') = '' THEN 'Unnamed'
                        ELSE regexp_replace(regexp_replace(name, '[\\/*?:\[\]]', '_', 'g'), '^\s+|\s+$', '', 'g') END, 1, 31) AS base
  FROM n
), r AS (
  SELECT *, substring(base, 1, 21) AS stem, row_number() OVER (PARTITION BY substring(base, 1, 21) ORDER BY first_seq) AS k FROM b
)
SELECT name,
       CASE WHEN k = 1 THEN stem || ' Dashboard'
            ELSE substring(base, 1, 21 - length(' ' || CAST(k AS VARCHAR))) || ' ' || CAST(k AS VARCHAR) || ' Dashboard' END AS label
FROM r
