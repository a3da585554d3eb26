WITH people AS (
  SELECT emp_id, position, upper(emp_id) AS rid, nullif(lower(regexp_replace(name, '^\s+|\s+$', '', 'g')), '') AS rname FROM roster
), t AS (
  SELECT *, nullif(lower(regexp_replace(name, '^\s+|\s+$', '', 'g')), '') AS tname FROM clean_tasks
), res AS (
  SELECT p.emp_id, t.seq, 'id' AS via FROM people p JOIN t ON p.rid = t.emp_id
  UNION ALL
  SELECT p.emp_id, t.seq, 'name' AS via FROM people p JOIN t ON p.rname = t.tname
  WHERE NOT EXISTS (SELECT 1 FROM clean_tasks x WHERE x.emp_id = p.rid)
)
SELECT * FROM res
