-- One row per order and day of waiting, counted by country and day.
WITH waiting AS (
    SELECT country, order_date, unnest(range(shipment_date - order_date))::INTEGER AS age FROM car_orders
)
SELECT country, order_date + age AS day, count(*) AS open_orders, avg(age) AS avg_age_days
FROM waiting
GROUP BY ALL
