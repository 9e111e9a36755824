-- Every pair of a country's cities is compared, and links are followed until nothing new is reached.
-- levenshtein() counts bytes, so this holds for ASCII names.
WITH RECURSIVE cities AS (
    SELECT country, city, count(*) AS total_orders FROM car_orders GROUP BY ALL
), links AS MATERIALIZED (
    SELECT a.country, a.city, b.city AS neighbour
    FROM cities a JOIN cities b ON a.country = b.country AND levenshtein(a.city, b.city) = 1
), reach (country, city, reached) AS (
    SELECT country, city, city FROM cities
    UNION
    SELECT r.country, r.city, l.neighbour FROM reach r JOIN links l ON l.country = r.country AND l.city = r.reached
)
SELECT r.country, r.city, max(c.total_orders) FILTER (c.city = r.city) AS total_orders,
    first(c.city ORDER BY c.total_orders DESC, c.city) AS usual_city, count(*) AS cluster_size,
    sum(c.total_orders)::BIGINT AS cluster_orders
FROM reach r JOIN cities c ON c.country = r.country AND c.city = r.reached
GROUP BY r.country, r.city
