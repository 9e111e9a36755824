-- The three most ordered models of each country.
WITH models AS (
    SELECT country, vehicle_brand,
        translate(vehicle_model, 'abcdefghijklmnopqrstuvwxyz', 'ABCDEFGHIJKLMNOPQRSTUVWXYZ') AS model,
        count(*) AS total_orders
    FROM car_orders
    WHERE '' NOT IN (country, vehicle_brand, vehicle_model)
    GROUP BY ALL
)
SELECT country, (row_number() OVER (PARTITION BY country ORDER BY total_orders DESC, vehicle_brand, model))::INTEGER AS position,
    vehicle_brand, model AS vehicle_model, total_orders,
    total_orders / sum(total_orders) OVER (PARTITION BY country) * 100 AS share_pct
FROM models
QUALIFY position <= 3
