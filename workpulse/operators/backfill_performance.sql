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
), acc AS (SELECT * FROM lay WHERE rows > 0 AND has_identifier), sc AS (
  SELECT r.file_id, r.row_no, l.*,
         CASE WHEN l.name_pos IS NOT NULL THEN r.cells[l.name_pos + 1] ELSE r.cells[l.emp_id_pos + 1] END AS raw,
         r.cells[l.emp_id_pos + 1] AS emp_cell,
         r.cells[l.performance_pos + 1] AS perf_cell,
         r.cells[l.status_pos + 1] AS status_cell,
         r.cells[l.report_date_pos + 1] AS date_cell
  FROM upload_rows r JOIN acc l ON r.file_id = l.file_id
), miss AS (
  SELECT file_id, bool_and(perf_cell IS NULL OR regexp_replace(perf_cell, '^\s+|\s+$', '', 'g')
           IN ('', 'NA', 'N/A', 'n/a', 'NaN', 'nan', 'null', 'NULL', 'None', '#N/A')) AS all_missing
  FROM sc GROUP BY file_id
), sd AS (
  SELECT sc.*, performance_pos IS NULL OR all_missing AS backfilled,
         lower(coalesce(status_cell, '')) AS s,
         regexp_replace(perf_cell, '^\s+|\s+$', '', 'g') AS pt
  FROM sc JOIN miss USING (file_id)
), scored AS (
  SELECT *,
    CASE WHEN backfilled THEN round_even((50.0 * CASE
            WHEN s LIKE '%complet%' OR s LIKE '%done%' OR s LIKE '%finish%' OR s LIKE '%closed%' THEN 1.0
            WHEN s LIKE '%progress%' OR s LIKE '%ongoing%' OR s LIKE '%working%' OR s LIKE '%active%' OR s LIKE '%started%' THEN 0.65
            ELSE 0.30 END::DOUBLE) * 100, 0) / 100
         WHEN regexp_matches(pt, '^[+-]?[0-9]+(\.[0-9]+)?$') THEN CAST(pt AS DOUBLE) END AS performance
  FROM sd
)
SELECT file_id, row_no, performance, backfilled FROM scored
