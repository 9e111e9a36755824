-- For every path with several uploads: how the records of its newest differ from those of its first.
WITH resent AS (
    SELECT file_path, count(*) AS uploads,
        first(file_id ORDER BY modified_at, file_id) AS first_file_id,
        last(file_id ORDER BY modified_at, file_id) AS newest_file_id
    FROM feed_files GROUP BY file_path HAVING uploads > 1
),
records AS ${segment_records},
earlier AS (SELECT file_path, record FROM resent JOIN records ON file_id = first_file_id),
later AS (SELECT file_path, record FROM resent JOIN records ON file_id = newest_file_id),
changes AS (
    SELECT file_path, 'unchanged' AS kind FROM (FROM later INTERSECT ALL FROM earlier)
    UNION ALL SELECT file_path, 'added' FROM (FROM later EXCEPT ALL FROM earlier)
    UNION ALL SELECT file_path, 'removed' FROM (FROM earlier EXCEPT ALL FROM later)
)
SELECT resent.*,
    count(*) FILTER (kind = 'unchanged') AS unchanged_records,
    count(*) FILTER (kind = 'added') AS added_records,
    count(*) FILTER (kind = 'removed') AS removed_records
FROM resent LEFT JOIN changes USING (file_path)
GROUP BY ALL
