-- Every day on which something was ordered or shipped.
SELECT date, strftime(date, '%Y%m%d')::INTEGER AS date_key, year(date)::INTEGER AS year,
    month(date)::INTEGER AS month, quarter(date)::INTEGER AS quarter, day(date)::INTEGER AS day
FROM (SELECT order_date AS date FROM car_orders UNION SELECT shipment_date FROM car_orders)
