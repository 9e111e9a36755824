-- Orders, rating and delay per brand.
SELECT vehicle_brand, count(*) AS total_orders, avg(rating) AS avg_rating, avg(delay_days) AS avg_delay
FROM car_orders
GROUP BY vehicle_brand
