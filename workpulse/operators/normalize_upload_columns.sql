WITH h AS (
  SELECT file_id, unnest(headers) AS header, generate_subscripts(headers, 1) - 1 AS position FROM upload_files
), hc AS (
  SELECT *, lower(regexp_replace(header, '^\s+|\s+$', '', 'g')) AS k FROM h
), hm AS (
  SELECT file_id, CAST(position AS INTEGER) AS position, header,
    CASE WHEN header IN ('Name', 'name') OR k IN ('employee name', 'employee') THEN 'name'
         WHEN k IN ('emp_id', 'employee id') THEN 'emp_id'
         WHEN k IN ('performance', 'performance (%)', 'employee performance', 'perf') OR header = 'Employee Performance (%)' THEN 'performance'
         WHEN k IN ('status', 'task_status', 'work status') OR header = 'Task Status' THEN 'status'
         WHEN k IN ('date', 'submission date', 'report date') THEN 'report_date' END AS canonical
  FROM hc
), norm AS (
  SELECT file_id, position, header, canonical,
         coalesce(canonical IS NOT NULL AND position = min(position) OVER (PARTITION BY file_id, canonical), false) AS used
  FROM hm
)
SELECT * FROM norm
