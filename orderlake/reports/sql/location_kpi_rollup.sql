-- The summary figures per city, per country and overall.
SELECT CASE grouping(country, city) WHEN 0 THEN 'city' WHEN 1 THEN 'country' ELSE 'all' END AS level, country, city,
    count(*) AS total_orders, avg(is_late_delivery::INTEGER) * 100 AS late_delivery_pct,
    avg(delay_days) AS avg_delay_days, avg(rating) AS avg_customer_rating
FROM car_orders
GROUP BY ROLLUP (country, city)
