-- Files whose non-empty lines equal those of a file with a smaller id.
WITH contents AS (
    SELECT file_id, list(value ORDER BY line_no) AS content, count(*) AS kept_lines
    FROM feed_lines WHERE value <> '' GROUP BY file_id
)
SELECT file_id, min(file_id) OVER (PARTITION BY content) AS original_file_id, kept_lines
FROM contents
QUALIFY file_id > original_file_id
