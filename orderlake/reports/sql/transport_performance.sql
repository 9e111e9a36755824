-- Lateness and exact duration percentiles per mode.
WITH ranked AS (
    SELECT transport_mode, delivery_duration_days AS days,
        100 * count(*) OVER (PARTITION BY transport_mode ORDER BY delivery_duration_days)
            // count(*) OVER (PARTITION BY transport_mode) AS pct
    FROM car_orders
    WHERE delivery_duration_days >= 0
), percentiles AS (
    SELECT transport_mode, min(days) FILTER (pct >= 50) AS p50_days, min(days) FILTER (pct >= 90) AS p90_days,
        min(days) FILTER (pct >= 99) AS p99_days
    FROM ranked
    GROUP BY transport_mode
), lateness AS (
    SELECT transport_mode, count(*) AS total_orders, avg(is_late_delivery::INTEGER) * 100 AS late_delivery_pct,
        avg(delay_days) AS avg_delay
    FROM car_orders
    GROUP BY transport_mode
)
SELECT * FROM lateness LEFT JOIN percentiles USING (transport_mode)
