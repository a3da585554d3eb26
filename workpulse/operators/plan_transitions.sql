WITH t AS (SELECT DISTINCT issue_key, transition_id, name FROM issue_transitions),
c AS (SELECT issue_key, lower(name) AS lname, min(transition_id) AS transition_id FROM t GROUP BY 1, 2),
a AS (SELECT issue_key, string_agg(name, ', ' ORDER BY name) AS names FROM (SELECT DISTINCT issue_key, name FROM t) GROUP BY 1)
SELECT r.request_id, r.issue_key, c.transition_id,
       CASE WHEN c.transition_id IS NOT NULL THEN 'Status updated to ' || r.target_status
            ELSE 'Status ''' || r.target_status || ''' not available. Available: ' || coalesce(a.names, '') END AS message
FROM transition_requests r
LEFT JOIN c ON r.issue_key = c.issue_key AND lower(r.target_status) = c.lname
LEFT JOIN a ON r.issue_key = a.issue_key
