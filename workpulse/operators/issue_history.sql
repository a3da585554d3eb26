WITH versions AS (
  SELECT key, try_strptime(fields.updated, '%Y-%m-%dT%H:%M:%S.%g%z') AS changed_at, exported_at,
         fields.status.name AS status, coalesce(fields.assignee.displayName, 'Unassigned') AS assignee
  FROM tracker_issues
), single AS (
  SELECT key, changed_at, status, assignee FROM versions WHERE changed_at IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY key, changed_at ORDER BY exported_at DESC, status DESC NULLS LAST, assignee DESC) = 1
), marked AS (
  SELECT *, CASE WHEN row_number() OVER w > 1 AND lag(status) OVER w IS NOT DISTINCT FROM status
                  AND lag(assignee) OVER w = assignee THEN 0 ELSE 1 END AS changed
  FROM single WINDOW w AS (PARTITION BY key ORDER BY changed_at)
), numbered AS (
  SELECT *, sum(changed) OVER (PARTITION BY key ORDER BY changed_at) AS period FROM marked
), periods AS (
  SELECT key, period, any_value(status) AS status, any_value(assignee) AS assignee, min(changed_at) AS valid_from, count(*) AS versions
  FROM numbered GROUP BY key, period
)
SELECT key, CAST(period AS INTEGER) AS period, status, assignee, valid_from,
       lead(valid_from) OVER (PARTITION BY key ORDER BY period) AS valid_to, versions
FROM periods
