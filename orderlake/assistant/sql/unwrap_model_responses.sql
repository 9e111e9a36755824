-- The reply in every response whose body is valid JSON with a string in the right place.
WITH bodies AS (
    SELECT DISTINCT response_id, if(json_valid(body), body, 'null') AS body FROM model_responses
)
SELECT response_id, coalesce(json_type(body, '$.choices[0].message.content') = 'VARCHAR', false) AS has_reply,
    if(has_reply, json_extract_string(body, '$.choices[0].message.content'), '') AS reply
FROM bodies
