-- Every logged reply once, with its statement and the guards' verdict.
WITH statements AS (
    SELECT DISTINCT reply_id, asked_at, question, regexp_replace(
        regexp_extract(replace(replace(coalesce(reply, ''), '```sql', ''), '```', ''), '(?s)[Ss][Ee][Ll][Ee][Cc][Tt].*'),
        '[\s\v\x1c-\x1f\x{85}\p{Z}]+$', ''
    ) AS statement
    FROM model_replies
)
SELECT *,
    CASE WHEN statement = '' THEN 'no_sql' WHEN contains(statement, 'silver.car_orders_clean') THEN 'accepted'
        ELSE 'not_allowed' END AS verdict
FROM statements
