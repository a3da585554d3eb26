WITH f AS (
  SELECT key, split_part(key, '-', 1) AS project,
         fields.summary AS summary, fields.description AS description,
         fields.status.name AS status, fields.priority.name AS priority,
         coalesce(fields.assignee.displayName, 'Unassigned') AS assignee,
         coalesce(fields.reporter.displayName, 'Unknown') AS reporter,
         CAST(try_strptime(fields.created, '%Y-%m-%dT%H:%M:%S.%g%z') AS TIMESTAMP) AS created,
         CAST(try_strptime(fields.updated, '%Y-%m-%dT%H:%M:%S.%g%z') AS TIMESTAMP) AS updated,
         fields.issuetype.name AS issue_type, fields.labels AS labels,
         'https://tracker.example.com/browse/' || key AS url, exported_at
  FROM tracker_issues
)
SELECT key, project, summary, description, status, priority, assignee, reporter, created, updated, issue_type, labels, url
FROM (SELECT *, row_number() OVER (PARTITION BY key ORDER BY updated DESC NULLS LAST, exported_at DESC NULLS LAST) AS rn FROM f)
WHERE rn = 1
