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
),
c AS (
  SELECT q.question, lower(regexp_replace(q.question, '^\s+|\s+$', '', 'g')) AS t, link.emp_id IS NOT NULL AS named
  FROM q LEFT JOIN link ON q.question = link.question
)
SELECT question,
  CASE
    WHEN NOT (contains(t, 'performance') OR contains(t, 'attendance') OR contains(t, 'ratio') OR contains(t, 'accuracy') OR contains(t, 'check-in') OR contains(t, 'checked-in') OR contains(t, 'checkins') OR contains(t, 'check-ins') OR contains(t, 'checked in') OR contains(t, 'work mode') OR contains(t, 'wfh') OR contains(t, 'wfo') OR contains(t, 'leave') OR contains(t, 'status') OR contains(t, 'dashboard') OR contains(t, 'employee') OR contains(t, 'in office') OR contains(t, 'working from home') OR contains(t, 'absent')) THEN 'clarify'
    WHEN named THEN 'employee'
    WHEN (contains(t, 'leave today') OR contains(t, 'on leave') OR contains(t, 'who is on leave')) THEN 'leave'
    WHEN (contains(t, 'checked-in today') OR contains(t, 'who checked-in') OR contains(t, 'checked in today') OR contains(t, 'today check-ins') OR contains(t, 'today checkins') OR contains(t, 'check-ins today')) THEN 'checked_in'
    WHEN (contains(t, 'attendance ratio') OR contains(t, 'attendance today') OR contains(t, 'attendance of today') OR contains(t, 'today attendance') OR contains(t, 'attendance for today') OR contains(t, 'ratio') OR contains(t, 'accuracy')) THEN 'ratio'
    WHEN (contains(t, 'working from home') OR contains(t, 'wfh')) THEN 'wfh'
    WHEN (contains(t, 'in office') OR contains(t, 'wfo') OR contains(t, 'work from office')) THEN 'wfo'
    WHEN (contains(t, 'absent')) THEN 'absent'
    ELSE 'search'
  END AS intent
FROM c
