WITH tokens AS (
    -- A blank stands for the end, as no word has one.
    SELECT doc_id, held_out, unnest(list_append(words, ' ')) AS token
    FROM ${document_words} JOIN (SELECT doc_id, crc32 % 10 = 0 AS held_out FROM ${document_id_checksums}) USING (doc_id)
), counts AS (
    SELECT token, count(*) AS seen FROM tokens WHERE NOT held_out GROUP BY token
), totals AS (
    SELECT CAST(coalesce(sum(seen), 0) AS BIGINT) AS train_tokens, count(*) AS vocabulary FROM counts
)
SELECT doc_id, held_out, count(*) AS n_tokens, count(seen) AS n_known, train_tokens,
       sum(log10((coalesce(seen, 0) + 0.1) / (train_tokens + 0.1 * (vocabulary + 1)))) AS base_score
FROM tokens LEFT JOIN counts USING (token), totals
GROUP BY ALL
