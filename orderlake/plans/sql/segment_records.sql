-- One row per record, without its leading number.
SELECT file_id, record_no, regexp_replace(piece, '^[0-9]+\. ?', '') AS record
FROM ${record_pieces}
