-- The most frequent accepted statement of every question.
WITH replies AS (
    SELECT *, trim(regexp_replace(
        translate(question, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), '[\s\v]+', ' ', 'g'
    ), ' ') AS question_text
    FROM ${guarded_replies}
), questions AS (
    SELECT question_text, count(*) AS asked, count(*) FILTER (verdict = 'accepted') AS accepted
    FROM replies WHERE question_text <> '' GROUP BY question_text
), best AS (
    SELECT question_text, statement, count(*) AS votes
    FROM replies WHERE verdict = 'accepted' GROUP BY question_text, statement
    QUALIFY row_number() OVER (PARTITION BY question_text ORDER BY votes DESC, statement) = 1
)
SELECT question_text, asked, accepted, statement AS best_statement, coalesce(votes, 0) AS best_count
FROM questions LEFT JOIN best USING (question_text)
