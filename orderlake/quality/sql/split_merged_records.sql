-- Records with several openings, cut before each but the first. Records hold no line feed, so it marks the cuts.
WITH marked AS (
    SELECT file_id, record_no,
        regexp_replace(record, '(On [A-Za-z]+ [0-9]{1,2}, [0-9]{4})', chr(10) || '\1', 'g') AS text
    FROM ${segment_records}
), cut AS (
    SELECT file_id, record_no, string_split(regexp_replace(text, '\n', ''), chr(10)) AS pieces FROM marked
)
SELECT file_id, record_no, generate_subscripts(pieces, 1)::INTEGER AS piece_no, unnest(pieces) AS piece
FROM cut
WHERE len(pieces) > 1
