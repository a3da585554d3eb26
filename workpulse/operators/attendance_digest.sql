WITH first AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY emp_id ORDER BY line_no) AS rn
    FROM clean_checkins WHERE day = DATE '2024-03-15') WHERE rn = 1
), look AS (
  SELECT rkey, name AS r_name, department AS r_department, role AS r_role FROM (
    SELECT *, upper(regexp_replace(emp_id, '^\s+|\s+$', '', 'g')) AS rkey,
           row_number() OVER (PARTITION BY upper(regexp_replace(emp_id, '^\s+|\s+$', '', 'g')) ORDER BY position) AS rn
    FROM roster) WHERE rn = 1
),
e AS (
  SELECT f.*, coalesce(r_name, f.emp_id) || ' (' || f.emp_id || ')' AS entry,
         regexp_replace(f.check_in_time, '^\s+|\s+$', '', 'g') AS t
  FROM first f LEFT JOIN look ON f.emp_id = look.rkey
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
  END AS secs FROM e),
tot AS (SELECT count(*) AS total FROM roster),
pre AS (SELECT count(*) AS present FROM first),
ab AS (
  SELECT coalesce(name, emp_id) || ' (' || emp_id || ')' AS entry, position FROM roster r
  WHERE NOT EXISTS (SELECT 1 FROM first f WHERE f.emp_id = upper(r.emp_id))
)
SELECT total, present, total - present AS absent,
       CASE WHEN total = 0 THEN 0.0 ELSE round_even(((present::DOUBLE / total) * 100) * 10, 0) / 10 END AS ratio,
       coalesce((SELECT list(entry ORDER BY line_no) FROM s WHERE status = 'WFO'), []) AS wfo,
       coalesce((SELECT list(entry ORDER BY line_no) FROM s WHERE status = 'WFH'), []) AS wfh,
       coalesce((SELECT list(entry ORDER BY line_no) FROM s WHERE status = 'On Leave'), []) AS on_leave,
       coalesce((SELECT list(entry ORDER BY position) FROM ab), []) AS absent_list,
       coalesce((SELECT list(entry || ' - ' || check_in_time ORDER BY line_no) FROM s WHERE coalesce(secs > 37800, false)), []) AS late_list
FROM tot, pre
