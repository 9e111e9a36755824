-- The members after the upsert, and the keys that must not have changed.
WITH members (dimension, name_1, name_2, name_3, old_key) AS (
    SELECT 'location', city, country, '', location_key FROM known_locations
    UNION ALL SELECT 'location', city, country, '', NULL FROM car_orders
    UNION ALL SELECT 'vehicle', vehicle_brand, vehicle_model, vehicle_color, vehicle_key FROM known_vehicles
    UNION ALL SELECT 'vehicle', vehicle_brand, vehicle_model, vehicle_color, NULL FROM car_orders
    UNION ALL SELECT 'transport', transport_mode, '', '', transport_key FROM known_transports
    UNION ALL SELECT 'transport', transport_mode, '', '', NULL FROM car_orders
)
SELECT dimension, name_1, name_2, name_3, min(old_key) AS kept_key FROM members GROUP BY ALL
