-- Numbered pieces that do not continue the count of the numbered piece before them.
WITH numbered AS (
    SELECT file_id, record_no, try_cast(regexp_extract(piece, '^([0-9]{1,9})\.', 1) AS INTEGER) AS ordinal
    FROM ${record_pieces}
), paired AS (
    SELECT *, lag(ordinal) OVER (PARTITION BY file_id ORDER BY record_no) AS previous_ordinal
    FROM numbered
    WHERE ordinal IS NOT NULL
)
SELECT *,
    CASE WHEN ordinal = previous_ordinal THEN 'repeat' WHEN ordinal < previous_ordinal THEN 'restart' ELSE 'gap' END AS kind
FROM paired
WHERE ordinal <> previous_ordinal + 1
