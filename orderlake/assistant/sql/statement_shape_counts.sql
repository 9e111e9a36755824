-- Accepted statements grouped with literals, case and spacing taken out.
WITH shaped AS (
    SELECT *, regexp_replace(regexp_replace(lowered, '''[^'']*''', '?', 'g'), '\b[0-9]+\b', '?', 'g') AS general
    FROM ${accepted_statements}
)
SELECT rtrim(regexp_replace(general, '[\s\v]+', ' ', 'g'), ' ;') AS shape, count(*) AS replies,
    count(DISTINCT statement) AS statements, min(asked_at) AS first_asked_at, max(asked_at) AS last_asked_at
FROM shaped
GROUP BY ALL
