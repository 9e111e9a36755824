-- Mean delay per order month.
SELECT year(order_date)::INTEGER AS year, month(order_date)::INTEGER AS month, count(*) AS total_orders,
    avg(delay_days) AS avg_delay
FROM car_orders
GROUP BY ALL
