SELECT id, city_ascii || ', ' || country AS city_country, admin_name,
       count(*) OVER namesakes AS group_size, min(id) OVER namesakes AS first_id
FROM cities_population
WHERE city_country IS NOT NULL
WINDOW namesakes AS (PARTITION BY city_country)
QUALIFY group_size > 1
