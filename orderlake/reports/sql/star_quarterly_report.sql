-- Quarterly figures, with country and mode only where the inherited dimensions know the member.
SELECT year(order_date)::INTEGER AS year, quarter(order_date)::INTEGER AS quarter, l.country, t.transport_mode,
    count(*) AS total_orders, avg(is_late_delivery::INTEGER) * 100 AS late_delivery_pct,
    avg(delivery_duration_days) AS avg_duration_days,
    count(*) FILTER (date_trunc('quarter', shipment_date) > order_date) AS shipped_in_later_quarter
FROM car_orders o
LEFT JOIN (SELECT DISTINCT city, country FROM known_locations) l ON l.city = o.city AND l.country = o.country
LEFT JOIN (SELECT DISTINCT transport_mode FROM known_transports) t ON t.transport_mode = o.transport_mode
GROUP BY ALL
