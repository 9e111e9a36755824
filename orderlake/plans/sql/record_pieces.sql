-- Each file's text, cut after the closing words. Pieces still carry their leading number.
WITH texts AS (
    SELECT file_id, trim(regexp_replace(string_agg(value, ' ' ORDER BY line_no), '[\s\v]+', ' ', 'g'), ' ') AS text
    FROM feed_lines
    GROUP BY file_id
), cut AS (
    SELECT file_id, string_split(replace(text, 'final release. ', 'final release.' || chr(10)), chr(10)) AS pieces
    FROM texts
    WHERE text <> ''
)
SELECT file_id, generate_subscripts(pieces, 1)::BIGINT AS record_no, unnest(pieces) AS piece
FROM cut
