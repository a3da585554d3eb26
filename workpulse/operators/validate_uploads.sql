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
), cnt AS (
  SELECT file_id, count(*) AS rows FROM upload_rows GROUP BY file_id
), layout AS (
  SELECT f.file_id, f.extension,
         max(CASE WHEN n.used AND n.canonical = 'name' THEN n.position END) AS name_pos,
         max(CASE WHEN n.used AND n.canonical = 'emp_id' THEN n.position END) AS emp_id_pos,
         max(CASE WHEN n.used AND n.canonical = 'performance' THEN n.position END) AS performance_pos,
         max(CASE WHEN n.used AND n.canonical = 'status' THEN n.position END) AS status_pos,
         max(CASE WHEN n.used AND n.canonical = 'report_date' THEN n.position END) AS report_date_pos,
         coalesce(any_value(cnt.rows), 0) AS rows
  FROM upload_files f LEFT JOIN norm n ON f.file_id = n.file_id LEFT JOIN cnt ON f.file_id = cnt.file_id
  GROUP BY f.file_id, f.extension
), lay AS (
  SELECT *, name_pos IS NOT NULL OR emp_id_pos IS NOT NULL AS has_identifier FROM layout
)
SELECT file_id, rows, has_identifier, rows > 0 AND has_identifier AS valid,
       list_filter(['performance', 'status', 'report_date'], lambda x:
         (x = 'performance' AND performance_pos IS NULL) OR (x = 'status' AND status_pos IS NULL)
         OR (x = 'report_date' AND report_date_pos IS NULL)) AS missing_recommended
FROM lay
