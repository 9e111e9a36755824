-- The summary of all orders.
SELECT count(*) AS total_orders, avg(is_late_delivery::INTEGER) * 100 AS late_delivery_pct,
    avg(delay_days) AS avg_delay_days, avg(rating) AS avg_customer_rating
FROM car_orders
