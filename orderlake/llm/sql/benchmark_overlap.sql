WITH texts AS (
    SELECT is_item, id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
    FROM (SELECT false AS is_item, doc_id AS id, text FROM documents UNION ALL SELECT true, item_id, text FROM benchmark)
), words AS (
    SELECT is_item, id, least(len(words), 10) AS size, unnest(words) AS word, generate_subscripts(words, 1) AS position
    FROM texts
), stretches AS (
    SELECT *, list(word) OVER (PARTITION BY is_item, id ORDER BY position ROWS BETWEEN CURRENT ROW AND 9 FOLLOWING) AS ahead
    FROM words
), hits AS (
    SELECT document.id, CAST(item.id AS VARCHAR) AS item_id, document.position + unnest(range(item.size)) AS position
    FROM stretches AS document
    JOIN stretches AS item ON document.word = item.word AND document.ahead[1:item.size] = item.ahead
    WHERE NOT document.is_item AND item.is_item AND len(item.ahead) = item.size
)
SELECT id AS doc_id, any_value(len(words)) AS n_words, count(DISTINCT position) AS n_hit,
       count(DISTINCT item_id) AS n_items,
       sha256(coalesce(string_agg(DISTINCT item_id, ',' ORDER BY item_id), '')) AS items_sha256,
       count(position) > 0 AS contaminated
FROM texts LEFT JOIN hits USING (id)
WHERE NOT is_item
GROUP BY id
