WITH first AS (
  SELECT emp_id, arg_min(line_no, line_no) AS line_no FROM clean_checkins WHERE day = DATE '2024-03-15' GROUP BY emp_id
), f AS (
  SELECT c.emp_id, c.check_in_time, regexp_replace(c.check_in_time, '^\s+|\s+$', '', 'g') AS t
  FROM clean_checkins c JOIN first USING (emp_id, line_no)
), s AS (SELECT *, CASE
    WHEN regexp_matches(t, '^(\d{1,2}):(\d{2})\s*([AaPp][Mm])$') THEN
      CASE WHEN CAST(regexp_extract(t, '^(\d{1,2}):(\d{2})\s*([AaPp][Mm])$', 1) AS INTEGER) BETWEEN 1 AND 12
            AND CAST(regexp_extract(t, '^(\d{1,2}):(\d{2})\s*([AaPp][Mm])$', 2) AS INTEGER) <= 59
           THEN ((CAST(regexp_extract(t, '^(\d{1,2}):(\d{2})\s*([AaPp][Mm])$', 1) AS INTEGER) % 12)
                 + CASE WHEN upper(regexp_extract(t, '^(\d{1,2}):(\d{2})\s*([AaPp][Mm])$', 3)) = 'PM' THEN 12 ELSE 0 END) * 3600
                + CAST(regexp_extract(t, '^(\d{1,2}):(\d{2})\s*([AaPp][Mm])$', 2) AS INTEGER) * 60 END
    WHEN regexp_matches(t, '^(\d{2}):(\d{2}):(\d{2})(\.\d+)?$') THEN
      CASE WHEN CAST(regexp_extract(t, '^(\d{2}):(\d{2}):(\d{2})(\.\d+)?$', 1) AS INTEGER) <= 23
            AND CAST(regexp_extract(t, '^(\d{2}):(\d{2}):(\d{2})(\.\d+)?$', 2) AS INTEGER) <= 59
            AND CAST(regexp_extract(t, '^(\d{2}):(\d{2}):(\d{2})(\.\d+)?$', 3) AS INTEGER) <= 59
           THEN CAST(regexp_extract(t, '^(\d{2}):(\d{2}):(\d{2})(\.\d+)?$', 1) AS INTEGER) * 3600
                + CAST(regexp_extract(t, '^(\d{2}):(\d{2}):(\d{2})(\.\d+)?$', 2) AS INTEGER) * 60
                + CAST(regexp_extract(t, '^(\d{2}):(\d{2}):(\d{2})(\.\d+)?$', 3) AS INTEGER)
                + coalesce(TRY_CAST(nullif(regexp_extract(t, '^(\d{2}):(\d{2}):(\d{2})(\.\d+)?$', 4), '') AS DOUBLE), 0.0) END
    WHEN regexp_matches(t, '^\d{4}-\d{2}-\d{2}[T ](\d{2}):(\d{2})(:(\d{2})(\.\d+)?)?([Zz]|[+-]\d{2}:?\d{2})?$') THEN
      CASE WHEN CAST(regexp_extract(t, '^\d{4}-\d{2}-\d{2}[T ](\d{2}):(\d{2})', 1) AS INTEGER) <= 23
            AND CAST(regexp_extract(t, '^\d{4}-\d{2}-\d{2}[T ](\d{2}):(\d{2})', 2) AS INTEGER) <= 59
            AND coalesce(TRY_CAST(nullif(regexp_extract(t, '^\d{4}-\d{2}-\d{2}[T ](\d{2}):(\d{2})(:(\d{2})(\.\d+)?)?', 4), '') AS INTEGER), 0) <= 59
           THEN CAST(regexp_extract(t, '^\d{4}-\d{2}-\d{2}[T ](\d{2}):(\d{2})', 1) AS INTEGER) * 3600
                + CAST(regexp_extract(t, '^\d{4}-\d{2}-\d{2}[T ](\d{2}):(\d{2})', 2) AS INTEGER) * 60
                + coalesce(TRY_CAST(nullif(regexp_extract(t, '^\d{4}-\d{2}-\d{2}[T ](\d{2}):(\d{2})(:(\d{2})(\.\d+)?)?', 4), '') AS INTEGER), 0)
                + coalesce(TRY_CAST(nullif(regexp_extract(t, '^\d{4}-\d{2}-\d{2}[T ](\d{2}):(\d{2})(:(\d{2})(\.\d+)?)?', 5), '') AS DOUBLE), 0.0) END
  END AS secs FROM f),
look AS (
  SELECT rkey, name AS r_name, department AS r_department, role AS r_role FROM (
    SELECT *, upper(regexp_replace(emp_id, '^\s+|\s+$', '', 'g')) AS rkey,
           row_number() OVER (PARTITION BY upper(regexp_replace(emp_id, '^\s+|\s+$', '', 'g')) ORDER BY position) AS rn
    FROM roster) WHERE rn = 1
)
SELECT s.emp_id, coalesce(r_name, s.emp_id) AS name, s.check_in_time
FROM s LEFT JOIN look ON s.emp_id = look.rkey
WHERE coalesce(secs > 37800, false)
