-- The clean order in every usable message.
WITH texts AS ${note_texts}
SELECT note_id, order_date, city, country, vehicle_color, vehicle_brand, vehicle_model, transport_mode, shipment_date,
    delay_days, rating, max_rating, inventory_verified, payment_confirmed, delivery_duration_days, is_late_delivery
FROM ${orders_of_texts}
