-- The standard fields of every message.
SELECT note_id, order_date, city, country, vehicle_color, vehicle_brand, vehicle_model, transport_mode,
    shipment_date, delay_days, rating, max_rating, inventory_verified, payment_confirmed
FROM ${note_fields}
