SELECT seq, coalesce(regexp_replace(support_request, '^\s+|\s+$', '', 'g') <> '', false) AS needs_support
FROM clean_tasks
