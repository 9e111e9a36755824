-- The clean orders in rejected messages, when dates and places may be written in other ways.
WITH matched AS (
    SELECT * EXCLUDE (order_date, shipment_date, city, country),
        regexp_extract(text, '(?:On|Dated) ([A-Za-z]+ \d{1,2}, \d{4}|\d{1,2} [A-Za-z]+ \d{4}|\d{4}-\d\d-\d\d)', 1) AS placed,
        regexp_extract(text, 'departed on ([A-Za-z]+ \d{1,2}, \d{4}|\d{1,2} [A-Za-z]+ \d{4}|\d{4}-\d\d-\d\d)', 1) AS shipped,
        regexp_extract(text, 'customer from ([^,]+?)(?:,| placed)', 1) AS town,
        regexp_extract(text, 'customer from (?:[^,]+, ){1,2}?([^,.]+?) placed', 1) AS land
    FROM ${note_fields}
    WHERE order_date IS NULL OR shipment_date IS NULL OR city = ''
)
SELECT note_id,
    try_strptime(placed, ['%B %d, %Y', '%b %d, %Y', '%d %B %Y', '%Y-%m-%d'])::DATE AS order_date,
    array_to_string([upper(w[1]) || lower(w[2:]) FOR w IN string_split(town, ' ')], ' ') AS city,
    upper(land) AS country,
    upper(m.vehicle_color[1]) || lower(m.vehicle_color[2:]) AS vehicle_color,
    upper(m.vehicle_brand[1]) || lower(m.vehicle_brand[2:]) AS vehicle_brand,
    vehicle_model,
    array_to_string([upper(w[1]) || lower(w[2:]) FOR w IN string_split(m.transport_mode, ' ')], ' ') AS transport_mode,
    try_strptime(shipped, ['%B %d, %Y', '%b %d, %Y', '%d %B %Y', '%Y-%m-%d'])::DATE AS shipment_date,
    delay_days, rating, max_rating, inventory_verified, payment_confirmed,
    (shipment_date - order_date)::INTEGER AS delivery_duration_days,
    delay_days > 0 AS is_late_delivery
FROM matched m
WHERE order_date IS NOT NULL AND shipment_date IS NOT NULL AND town <> ''
