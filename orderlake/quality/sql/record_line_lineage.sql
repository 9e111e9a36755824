-- Word by word: a word belongs to the record that follows all record ends before it.
WITH lines AS (
    SELECT file_id, line_no, regexp_extract_all(value, '[^\s\v]+') AS words FROM feed_lines
), words AS (
    SELECT file_id, line_no, generate_subscripts(words, 1) AS word_no, unnest(words) AS word FROM lines
), ends AS (
    SELECT *, word = 'release.'
        AND ends_with(lag(word, 1, '') OVER (PARTITION BY file_id ORDER BY line_no, word_no), 'final') AS is_end
    FROM words
), placed AS (
    SELECT file_id, line_no,
        1 + sum(is_end::INTEGER) OVER (PARTITION BY file_id ORDER BY line_no, word_no) - is_end::INTEGER AS record_no
    FROM ends
)
SELECT file_id, record_no::BIGINT AS record_no, min(line_no) AS first_line_no, max(line_no) AS last_line_no,
    count(DISTINCT line_no) AS line_count
FROM placed
GROUP BY ALL
