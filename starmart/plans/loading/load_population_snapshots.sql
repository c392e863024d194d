SELECT time_id, city_id, max(h.population) AS population
FROM population_history h JOIN calendar USING (time_id) JOIN loaded_cities ON id = city_id
WHERE time_id <> '2020Q4' GROUP BY ALL
UNION ALL SELECT '2020Q4', id, population FROM loaded_cities
