SELECT id AS city_id, city_ascii, coalesce(c.population, h.population) AS population,
       time_id AS counted_in
FROM cities_population c LEFT JOIN population_history h
  ON h.city_id = id AND c.population IS NULL AND h.population > 0 AND time_id ~ '^[0-9]{4}Q[1-4]$'
QUALIFY row_number() OVER (PARTITION BY id ORDER BY time_id DESC, h.population DESC) = 1
