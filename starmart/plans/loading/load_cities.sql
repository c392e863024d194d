SELECT * EXCLUDE (population) FROM loaded_cities
