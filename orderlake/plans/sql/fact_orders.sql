-- Every order with the keys of its members in the inherited dimensions.
SELECT order_key,
    strftime(order_date, '%Y%m%d')::INTEGER AS order_date_key,
    strftime(shipment_date, '%Y%m%d')::INTEGER AS shipment_date_key,
    (SELECT min(location_key) FROM known_locations k WHERE k.city = o.city AND k.country = o.country) AS location_key,
    (SELECT min(vehicle_key) FROM known_vehicles k
        WHERE k.vehicle_brand = o.vehicle_brand AND k.vehicle_model = o.vehicle_model
            AND k.vehicle_color = o.vehicle_color) AS vehicle_key,
    (SELECT min(transport_key) FROM known_transports k WHERE k.transport_mode = o.transport_mode) AS transport_key,
    delay_days, rating, delivery_duration_days, is_late_delivery, inventory_verified, payment_confirmed
FROM car_orders o
