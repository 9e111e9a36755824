-- The orders with the greatest delay.
SELECT order_key, order_date, shipment_date, delay_days
FROM car_orders
WHERE delay_days = (SELECT max(delay_days) FROM car_orders)
