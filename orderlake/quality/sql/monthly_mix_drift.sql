-- How far the shares of countries, brands and modes moved against the month before.
WITH shares AS (
    SELECT date_trunc('month', order_date)::DATE AS order_month, column_name, value,
        count(*) / sum(count(*)) OVER (PARTITION BY order_month, column_name) AS share
    FROM (UNPIVOT car_orders ON country, vehicle_brand, transport_mode INTO NAME column_name VALUE value)
    GROUP BY order_month, column_name, value
),
earlier AS (SELECT (order_month + INTERVAL 1 MONTH)::DATE AS order_month, column_name, value, share FROM shares)
SELECT order_month, column_name,
    50 * sum(abs(coalesce(shares.share, 0) - coalesce(earlier.share, 0))) AS shift_pct,
    count(*) FILTER (earlier.share IS NULL) AS new_values,
    count(*) FILTER (shares.share IS NULL) AS lost_values
FROM shares FULL JOIN earlier USING (order_month, column_name, value)
GROUP BY order_month, column_name
HAVING count(shares.share) > 0 AND count(earlier.share) > 0
