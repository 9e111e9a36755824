-- Every message once, with its single-spaced text.
SELECT DISTINCT note_id, sent_at, record, regexp_replace(coalesce(record, ''), '[\s\v]+', ' ', 'g') AS text
FROM order_notes
