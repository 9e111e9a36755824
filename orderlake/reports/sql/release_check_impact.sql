-- Lateness by mode and checks, relative to the fully checked orders of the mode.
WITH groups AS (
    SELECT transport_mode, inventory_verified, payment_confirmed, count(*) AS total_orders,
        avg(is_late_delivery::INTEGER) * 100 AS late_delivery_pct, avg(delivery_duration_days) AS avg_duration_days
    FROM car_orders
    GROUP BY ALL
)
SELECT g.*, g.late_delivery_pct / nullif(checked.late_delivery_pct, 0) AS late_ratio
FROM groups g
LEFT JOIN groups checked
    ON checked.transport_mode = g.transport_mode AND checked.inventory_verified AND checked.payment_confirmed
