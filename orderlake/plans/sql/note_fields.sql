-- Every message once, with its text and fields.
WITH texts AS ${note_texts}
SELECT * FROM ${fields_of_texts}
