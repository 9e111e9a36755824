-- Records that repeat the text of an earlier one.
SELECT file_id, record_no, first_value(file_id) OVER same_text AS original_file_id,
    first_value(record_no) OVER same_text AS original_record_no, count(*) OVER (PARTITION BY record) AS copies
FROM ${segment_records}
WHERE record <> ''
WINDOW same_text AS (PARTITION BY record ORDER BY file_id, record_no)
QUALIFY row_number() OVER same_text > 1
