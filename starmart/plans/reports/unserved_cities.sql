SELECT id AS city_id, city_ascii, population, there AS nearest_id, km AS distance_km
FROM cities_population
LEFT JOIN (FROM distances SEMI JOIN supply ON city_id = there WHERE km <= 50) ON here = id
WHERE country = 'Homeland' AND id NOT IN (SELECT city_id FROM supply)
QUALIFY row_number() OVER (PARTITION BY id ORDER BY round(km * 1000), there) = 1
