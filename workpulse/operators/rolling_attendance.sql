WITH d AS (
  SELECT emp_id, day, count(*) AS events,
         count(*) FILTER (WHERE status = 'WFO') AS wfo,
         count(*) FILTER (WHERE status = 'WFH') AS wfh,
         bool_or(status IN ('WFO', 'WFH')) AS present,
         bool_or(status = 'On Leave') AS leave,
         arg_max(status, line_no) AS last_status
  FROM clean_checkins WHERE day <= DATE '2024-03-15' GROUP BY emp_id, day
), g AS (
  SELECT emp_id,
         coalesce(sum(events) FILTER (WHERE day >= DATE '2024-03-15' - 7), 0) AS w7_records,
         count(*) FILTER (WHERE day >= DATE '2024-03-15' - 7) AS w7_days,
         count(*) FILTER (WHERE day >= DATE '2024-03-15' - 7 AND present) AS w7_present_days,
         count(*) FILTER (WHERE day >= DATE '2024-03-15' - 7 AND leave) AS w7_leave_days,
         coalesce(sum(wfo) FILTER (WHERE day >= DATE '2024-03-15' - 7), 0) AS w7_wfo,
         coalesce(sum(wfh) FILTER (WHERE day >= DATE '2024-03-15' - 7), 0) AS w7_wfh,
         coalesce(sum(events) FILTER (WHERE day >= DATE '2024-03-15' - 30), 0) AS w30_records,
         count(*) FILTER (WHERE day >= DATE '2024-03-15' - 30) AS w30_days,
         count(*) FILTER (WHERE day >= DATE '2024-03-15' - 30 AND present) AS w30_present_days,
         count(*) FILTER (WHERE day >= DATE '2024-03-15' - 30 AND leave) AS w30_leave_days,
         coalesce(sum(wfo) FILTER (WHERE day >= DATE '2024-03-15' - 30), 0) AS w30_wfo,
         coalesce(sum(wfh) FILTER (WHERE day >= DATE '2024-03-15' - 30), 0) AS w30_wfh,
         max(last_status) FILTER (WHERE day = DATE '2024-03-15') AS today_status
  FROM d GROUP BY emp_id
)
SELECT emp_id,
       CAST(w7_records AS BIGINT) AS w7_records, w7_days, w7_present_days, w7_leave_days,
       CASE WHEN w7_days = 0 THEN 0.0 ELSE round_even(((w7_present_days::DOUBLE / w7_days) * 100) * 10, 0) / 10 END AS w7_rate,
       CAST(w7_wfo AS BIGINT) AS w7_wfo, CAST(w7_wfh AS BIGINT) AS w7_wfh,
       CAST(w30_records AS BIGINT) AS w30_records, w30_days, w30_present_days, w30_leave_days,
       CASE WHEN w30_days = 0 THEN 0.0 ELSE round_even(((w30_present_days::DOUBLE / w30_days) * 100) * 10, 0) / 10 END AS w30_rate,
       CAST(w30_wfo AS BIGINT) AS w30_wfo, CAST(w30_wfh AS BIGINT) AS w30_wfh,
       today_status
FROM g
