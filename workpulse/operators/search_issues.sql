WITH f AS (
  SELECT key, fields.summary AS summary, fields.status.name AS status, fields.priority.name AS priority,
         coalesce(fields.assignee.displayName, 'Unassigned') AS assignee,
         CAST(try_strptime(fields.created, '%Y-%m-%dT%H:%M:%S.%g%z') AS TIMESTAMP) AS created,
         CAST(try_strptime(fields.updated, '%Y-%m-%dT%H:%M:%S.%g%z') AS TIMESTAMP) AS updated, exported_at
  FROM tracker_issues
), i AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY key ORDER BY updated DESC NULLS LAST, exported_at DESC NULLS LAST) AS rn FROM f)
  WHERE rn = 1
)
SELECT CAST(row_number() OVER (ORDER BY created DESC NULLS LAST, key) AS INTEGER) AS rank,
       key, summary, status, priority, assignee, CAST(created AS DATE) AS created_day
FROM i ORDER BY created DESC NULLS LAST, key LIMIT 50
