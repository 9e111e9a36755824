-- The rows of a relation called `texts` that hold a usable order, cleaned.
SELECT * EXCLUDE (city, country, vehicle_brand, vehicle_color, transport_mode),
    array_to_string([upper(w[1]) || lower(w[2:]) FOR w IN string_split(city, ' ')], ' ') AS city,
    upper(country) AS country,
    upper(vehicle_brand[1]) || lower(vehicle_brand[2:]) AS vehicle_brand,
    upper(vehicle_color[1]) || lower(vehicle_color[2:]) AS vehicle_color,
    array_to_string([upper(w[1]) || lower(w[2:]) FOR w IN string_split(transport_mode, ' ')], ' ') AS transport_mode,
    (shipment_date - order_date)::INTEGER AS delivery_duration_days,
    delay_days > 0 AS is_late_delivery
FROM ${fields_of_texts} AS fields
WHERE order_date IS NOT NULL AND shipment_date IS NOT NULL AND fields.city <> ''
