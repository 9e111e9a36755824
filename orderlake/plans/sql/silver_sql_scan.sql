-- Publishing changes nothing.
SELECT * FROM car_orders
