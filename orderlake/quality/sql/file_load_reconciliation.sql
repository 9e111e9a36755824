-- What every file gave.
WITH lines AS (
    SELECT file_id, count(*) AS total, count(*) FILTER (coalesce(value, '') = '') AS blank
    FROM feed_lines GROUP BY file_id
), records AS (
    SELECT file_id, count(*) AS total, NOT ends_with(arg_max(record, record_no), 'final release.') AS cut_off
    FROM ${segment_records} GROUP BY file_id
), clean AS (
    SELECT file_id, count(*) AS total FROM ${silver_orders} GROUP BY file_id
)
SELECT file_id, file_path, coalesce(lines.total, 0) AS total_lines, coalesce(lines.blank, 0) AS empty_lines,
    coalesce(records.total, 0) AS records, coalesce(clean.total, 0) AS clean_orders,
    coalesce(records.total, 0) - coalesce(clean.total, 0) AS rejected_records,
    coalesce(records.cut_off, false) AS cut_off
FROM feed_files FULL JOIN lines USING (file_id) LEFT JOIN records USING (file_id) LEFT JOIN clean USING (file_id)
