WITH e AS (
  SELECT list_id, phones, chat_ids, unnest(emails) AS email, generate_subscripts(emails, 1) AS i FROM contact_lists
), d AS (
  SELECT list_id, CAST(i - 1 AS INTEGER) AS position, email,
         CASE WHEN len(phones) >= i THEN phones[i] END AS phone,
         CASE WHEN len(chat_ids) >= i THEN chat_ids[i] END AS chat_id,
         split_part(email, '@', 1) AS local
  FROM e WHERE coalesce(regexp_replace(email, '^\s+|\s+$', '', 'g'), '') <> ''
), names AS (
  SELECT DISTINCT name FROM clean_tasks WHERE report_date = DATE '2024-03-15' AND name IS NOT NULL
), missing AS (
  SELECT * FROM d WHERE NOT EXISTS (
    SELECT 1 FROM names n
    WHERE d.email = n.name OR d.local = n.name
       OR contains(lower(d.local), lower(n.name)) OR contains(lower(n.name), lower(d.local)))
)
SELECT list_id, position, email FROM missing
