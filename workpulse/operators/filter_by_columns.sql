WITH c AS (
  SELECT *, coalesce(status = 'Completed', false) AND coalesce(priority = 'High', false) AS keep FROM clean_tasks
), n AS (
  SELECT count(*) FILTER (WHERE keep) AS kept, count(*) AS total FROM c
)
SELECT seq, name, project, status, kept, total FROM c, n WHERE keep
