-- The CRC-32 of each id as text, one bit at a time.
WITH RECURSIVE steps(doc_id, digits, step, state) AS (
    SELECT doc_id, CAST(doc_id AS VARCHAR), 0, CAST(4294967295 AS BIGINT) FROM documents
    UNION ALL
    SELECT doc_id, digits, step + 1,
           xor(state >> 1, (xor(state, ascii(digits[step // 8 + 1]) >> (step % 8)) & 1) * 3988292384)
    FROM steps
    WHERE step < 8 * length(digits)
)
SELECT doc_id, xor(state, 4294967295) AS crc32 FROM steps WHERE step = 8 * length(digits)
