-- The fields of every message under the more forgiving patterns.
WITH grouped AS (
    SELECT note_id, text,
        regexp_extract(text, 'order for an? ((?:dark |DARK )?[\p{L}-]+) ([\p{L}-]+) ([\p{L}0-9-]+)',
            ['color', 'brand', 'model']) AS vehicle,
        regexp_extract(text, 'rating of ([0-9]+(?:\.[0-9]+)?) out of ([0-9]+)', ['mark', 'scale']) AS marks
    FROM ${note_texts}
)
SELECT note_id,
    regexp_extract(text, 'customer from ([^,]+?)(?:,| placed)', 1) AS city,
    regexp_extract(text, 'customer from (?:[^,]+, ){1,2}?([^,.]+?) placed', 1) AS country,
    vehicle.color AS vehicle_color,
    vehicle.brand AS vehicle_brand,
    vehicle.model AS vehicle_model,
    regexp_extract(text, '(?:dispatch via|transfer by) ([A-Za-z -]+)[.,]', 1) AS transport_mode,
    try_cast(regexp_extract(text, 'delay of ([0-9]+) day', 1) AS INTEGER) AS delay_days,
    try_cast(marks.mark AS DOUBLE) AS rating,
    try_cast(marks.scale AS INTEGER) AS max_rating
FROM grouped
