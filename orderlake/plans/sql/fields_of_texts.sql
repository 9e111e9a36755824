-- The rows of a relation called `texts`, with the unparsed and the typed fields of their `text`.
WITH matched AS (
    SELECT *,
        regexp_extract(text, 'On ([A-Za-z]+ \d{1,2}, \d{4})', 1) AS order_date_text,
        regexp_extract(text, 'customer from ([A-Za-z\s]+),', 1) AS city,
        regexp_extract(text, 'customer from [A-Za-z\s]+, ([A-Za-z\s]+) placed', 1) AS country,
        regexp_extract(text, 'order for a ([A-Za-z]+)', 1) AS vehicle_color,
        regexp_extract(text, 'order for a [A-Za-z]+ ([A-Za-z]+)', 1) AS vehicle_brand,
        regexp_extract(text, 'order for a [A-Za-z]+ [A-Za-z]+ ([A-Za-z0-9]+)', 1) AS vehicle_model,
        regexp_extract(text, 'dispatch via ([A-Za-z\s]+)\.', 1) AS transport_mode,
        regexp_extract(text, 'departed on ([A-Za-z]+ \d{1,2}, \d{4})', 1) AS shipment_date_text,
        regexp_extract(text, 'delay of (\d+) days', 1) AS delay_days_text,
        regexp_extract(text, 'rating of (\d+) out of', 1) AS rating_text,
        regexp_extract(text, 'out of (\d+)', 1) AS max_rating_text
    FROM texts
)
SELECT *,
    try_strptime(order_date_text, '%B %d, %Y')::DATE AS order_date,
    try_strptime(shipment_date_text, '%B %d, %Y')::DATE AS shipment_date,
    try_cast(delay_days_text AS INTEGER) AS delay_days,
    try_cast(rating_text AS INTEGER) AS rating,
    try_cast(max_rating_text AS INTEGER) AS max_rating,
    contains(text, 'inventory verification') AS inventory_verified,
    contains(text, 'payment confirmation') AS payment_confirmed
FROM matched
