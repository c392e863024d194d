SELECT id AS city_id, '2020Q4' AS time_id, population
FROM cities_population c
WHERE NOT EXISTS (FROM population_history h WHERE h.city_id = c.id AND h.time_id = '2020Q4')
