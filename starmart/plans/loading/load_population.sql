SELECT '2020Q4' AS time_id, id AS city_id, population FROM loaded_cities
