WITH c AS (SELECT *, regexp_replace(check_in_time, '^\s+|\s+$', '', 'g') AS t FROM clean_checkins),
p AS (
  SELECT *, regexp_matches(t, '^\d{4}-\d{2}-\d{2}[T ](\d{2}):(\d{2})(:(\d{2})(\.\d+)?)?([Zz]|[+-]\d{2}:?\d{2})?$') AS iso,
         TRY_CAST(regexp_extract(t, '^\d{4}-\d{2}-\d{2}[T ](\d{2}):(\d{2})', 1) AS INTEGER) AS h,
         TRY_CAST(regexp_extract(t, '^\d{4}-\d{2}-\d{2}[T ](\d{2}):(\d{2})', 2) AS INTEGER) AS m
  FROM c
)
SELECT line_no,
       CASE status WHEN 'WFO' THEN '🟢 Work From Office' WHEN 'WFH' THEN '🔵 Work From Home'
                   WHEN 'On Leave' THEN '⚪ On Leave' ELSE '⚫ No Status' END AS badge,
       CASE WHEN check_in_time IS NULL THEN 'N/A'
            WHEN iso AND h <= 23 AND m <= 59
            THEN printf('%02d:%02d %s', CASE WHEN h % 12 = 0 THEN 12 ELSE h % 12 END, m, CASE WHEN h < 12 THEN 'AM' ELSE 'PM' END)
            ELSE check_in_time END AS shown_time
FROM p
