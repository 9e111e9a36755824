-- Every order under its city's usual spelling, with the spelling that it had if that was another.
SELECT order_key, usual_city AS city, country, nullif(city, usual_city) AS old_city
FROM car_orders JOIN ${city_spelling_clusters} USING (country, city)
