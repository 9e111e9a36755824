-- Every rule that an order breaks.
SELECT order_key, 'ships_before_order' AS rule FROM car_orders WHERE shipment_date < order_date
UNION ALL
SELECT order_key, 'delay_exceeds_duration' FROM car_orders
WHERE delivery_duration_days >= 0 AND delivery_duration_days < delay_days
UNION ALL
SELECT order_key, 'rating_off_scale' FROM car_orders WHERE rating < 1 OR rating > max_rating
UNION ALL
SELECT order_key, 'missing_country' FROM car_orders WHERE country = ''
UNION ALL
SELECT order_key, 'missing_vehicle' FROM car_orders WHERE '' IN (vehicle_brand, vehicle_model, vehicle_color)
UNION ALL
SELECT order_key, 'missing_transport' FROM car_orders WHERE transport_mode = ''
UNION ALL
SELECT order_key, 'repeated_order' FROM car_orders
QUALIFY order_key > min(order_key) OVER (
    PARTITION BY order_date, city, country, vehicle_color, vehicle_brand, vehicle_model, transport_mode,
        shipment_date, delay_days, rating, max_rating, inventory_verified, payment_confirmed,
        delivery_duration_days, is_late_delivery
)
