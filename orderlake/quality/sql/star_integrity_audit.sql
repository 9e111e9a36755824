-- How the inherited dimensions differ from the members that the orders use.
WITH mentions (dimension, member, is_stored) AS (
    SELECT 'location', [city, country], true FROM known_locations
    UNION ALL SELECT 'location', [city, country], false FROM car_orders
    UNION ALL SELECT 'vehicle', [vehicle_brand, vehicle_model, vehicle_color], true FROM known_vehicles
    UNION ALL SELECT 'vehicle', [vehicle_brand, vehicle_model, vehicle_color], false FROM car_orders
    UNION ALL SELECT 'transport', [transport_mode], true FROM known_transports
    UNION ALL SELECT 'transport', [transport_mode], false FROM car_orders
), tallies AS (
    SELECT dimension, count(*) FILTER (is_stored) AS stored, count(*) FILTER (NOT is_stored) AS used
    FROM mentions GROUP BY dimension, member
)
SELECT dimension, coalesce(sum(stored), 0)::BIGINT AS members,
    coalesce(sum(stored) FILTER (used = 0), 0)::BIGINT AS unused_members,
    count(*) FILTER (stored = 0) AS missing_members,
    coalesce(sum(used) FILTER (stored = 0), 0)::BIGINT AS unmatched_orders
FROM (VALUES ('location'), ('vehicle'), ('transport')) AS dimensions (dimension) LEFT JOIN tallies USING (dimension)
GROUP BY dimension
