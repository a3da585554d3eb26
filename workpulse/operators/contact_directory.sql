WITH e AS (
  SELECT list_id, phones, chat_ids, unnest(emails) AS email, generate_subscripts(emails, 1) AS i FROM contact_lists
)
SELECT list_id, CAST(i - 1 AS INTEGER) AS position, email,
       CASE WHEN len(phones) >= i THEN phones[i] END AS phone,
       CASE WHEN len(chat_ids) >= i THEN chat_ids[i] END AS chat_id
FROM e WHERE coalesce(regexp_replace(email, '^\s+|\s+$', '', 'g'), '') <> ''
