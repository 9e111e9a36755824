-- The clean orders of the feed, without the generated key and the load time.
WITH texts AS (SELECT *, record AS text FROM ${segment_records})
SELECT file_id, record_no, record, order_date, city, country, vehicle_color, vehicle_brand, vehicle_model,
    transport_mode, shipment_date, delay_days, rating, max_rating, inventory_verified, payment_confirmed,
    delivery_duration_days, is_late_delivery
FROM ${orders_of_texts}
