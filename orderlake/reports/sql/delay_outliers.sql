-- Delays beyond the outer fence of their country and mode.
WITH ranked AS (
    SELECT order_key, country, transport_mode, delay_days,
        cume_dist() OVER (PARTITION BY country, transport_mode ORDER BY delay_days) AS share
    FROM car_orders
    WHERE delay_days > 0
), quartiles AS (
    SELECT country, transport_mode, min(delay_days::BIGINT) FILTER (share >= 0.25) AS q1,
        min(delay_days::BIGINT) FILTER (share >= 0.75) AS q3
    FROM ranked
    GROUP BY ALL
)
SELECT order_key, country, transport_mode, delay_days, q3 + 3 * (q3 - q1) AS limit_days
FROM ranked JOIN quartiles USING (country, transport_mode)
WHERE delay_days > limit_days
