-- Each brand's months, joined to the month and the year before.
WITH months AS (
    SELECT vehicle_brand, date_trunc('month', order_date)::DATE AS order_month, count(*) AS total_orders
    FROM car_orders
    GROUP BY ALL
)
SELECT m.*, m.total_orders / sum(m.total_orders) OVER (PARTITION BY m.order_month) * 100 AS share_pct,
    coalesce(p.total_orders, 0) AS previous_month_orders, coalesce(y.total_orders, 0) AS previous_year_orders,
    (m.total_orders - y.total_orders) / y.total_orders * 100 AS yearly_growth_pct
FROM months m
LEFT JOIN months p ON p.vehicle_brand = m.vehicle_brand AND p.order_month = m.order_month - INTERVAL 1 MONTH
LEFT JOIN months y ON y.vehicle_brand = m.vehicle_brand AND y.order_month = m.order_month - INTERVAL 1 YEAR
