-- Fields whose pattern finds different texts in one message.
WITH found AS (
    SELECT note_id, unnest([
        {field: 'order_date', texts: regexp_extract_all(text, 'On ([A-Za-z]+ \d{1,2}, \d{4})', 1)},
        {field: 'shipment_date', texts: regexp_extract_all(text, 'departed on ([A-Za-z]+ \d{1,2}, \d{4})', 1)},
        {field: 'transport_mode', texts: regexp_extract_all(text, 'dispatch via ([A-Za-z\s]+)\.', 1)},
        {field: 'delay_days', texts: regexp_extract_all(text, 'delay of (\d+) days', 1)},
        {field: 'max_rating', texts: regexp_extract_all(text, 'out of (\d+)', 1)}
    ], max_depth := 2)
    FROM ${note_texts}
)
SELECT note_id, field, len(texts)::INTEGER AS matches, texts[1] AS first_text, texts[-1] AS last_text
FROM found
WHERE len(list_distinct(texts)) > 1
