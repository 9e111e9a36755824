-- Five-point ratings per brand and length of delay.
SELECT vehicle_brand,
    CASE WHEN delay_days IS NULL THEN 'unknown' WHEN delay_days >= 15 THEN '15+' WHEN delay_days >= 8 THEN '8-14'
        WHEN delay_days >= 4 THEN '4-7' WHEN delay_days >= 1 THEN '1-3' ELSE 'none' END AS delay_band,
    count(*) AS rated_orders, avg(rating) AS avg_rating, avg((rating IN (1, 2))::INTEGER) * 100 AS low_rating_pct
FROM car_orders
WHERE max_rating = 5 AND rating BETWEEN 1 AND 5
GROUP BY ALL
