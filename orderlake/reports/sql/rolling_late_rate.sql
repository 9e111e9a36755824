-- A 28-day window over the orders themselves.
SELECT DISTINCT country, transport_mode, shipment_date,
    count(*) OVER (PARTITION BY country, transport_mode, shipment_date) AS day_orders,
    count(*) OVER recent AS window_orders,
    avg(is_late_delivery::INTEGER) OVER recent * 100 AS late_delivery_pct,
    avg(delay_days) OVER recent AS avg_delay
FROM car_orders
WINDOW recent AS (
    PARTITION BY country, transport_mode ORDER BY shipment_date RANGE BETWEEN INTERVAL 27 DAYS PRECEDING AND CURRENT ROW
)
