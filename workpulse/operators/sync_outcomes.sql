WITH s AS (SELECT *, coalesce(success, false) AND coalesce(issue_key <> '', false) AS ok FROM sync_results)
SELECT count(*) FILTER (WHERE ok) AS success_count,
       count(*) FILTER (WHERE NOT ok) AS failure_count,
       coalesce(list(issue_key ORDER BY result_id) FILTER (WHERE ok), []) AS created,
       coalesce(list('Failed: ' || coalesce(summary, 'Unknown') || ' - ' || coalesce(message, '') ORDER BY result_id) FILTER (WHERE NOT ok), []) AS errors
FROM s
