-- Messages that lack a critical field.
SELECT note_id, record, order_date IS NULL AS bad_order_date, shipment_date IS NULL AS bad_shipment_date,
    city = '' AS no_city
FROM ${note_fields}
WHERE bad_order_date OR bad_shipment_date OR no_city
