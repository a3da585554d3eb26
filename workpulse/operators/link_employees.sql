WITH q AS (SELECT DISTINCT content AS question FROM chat_log WHERE role = 'user'),
a AS (
  SELECT emp_id, position, 1 AS tier, lower(emp_id) AS alias FROM roster
  UNION ALL
  SELECT emp_id, position, 2, nullif(lower(regexp_replace(name, '^\s+|\s+$', '', 'g')), '') FROM roster
  UNION ALL
  SELECT emp_id, position, 3, w FROM (
    SELECT emp_id, position, unnest(regexp_split_to_array(lower(name), '[\s\p{Z}]+')) AS w FROM roster)
  WHERE length(w) > 2
), m AS (
  SELECT q.question, a.emp_id, a.tier, a.position
  FROM q JOIN a ON a.alias IS NOT NULL AND contains(lower(q.question), a.alias)
), link AS (
  SELECT question, arg_min(emp_id, (tier, position)) AS emp_id, CAST(min(tier) AS INTEGER) AS tier
  FROM m GROUP BY question
)
SELECT question, emp_id, tier FROM link
