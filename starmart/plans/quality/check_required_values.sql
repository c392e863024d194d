SELECT 'cities_population' AS table_name, id AS record_id, 'city_ascii' AS column_name
FROM cities_population WHERE city_ascii IS NULL
UNION SELECT 'cities_population', id, 'country' FROM cities_population WHERE country IS NULL
UNION SELECT 'births', row_id, 'time_id' FROM births WHERE time_id IS NULL
UNION SELECT 'births', row_id, 'city' FROM births WHERE city IS NULL
UNION SELECT 'births', row_id, 'country' FROM births WHERE country IS NULL
UNION SELECT 'earnings', row_id, 'time_id' FROM earnings WHERE time_id IS NULL
UNION SELECT 'earnings', row_id, 'city' FROM earnings WHERE city IS NULL
UNION SELECT 'earnings', row_id, 'sex' FROM earnings WHERE sex IS NULL
UNION SELECT 'kindergartens', row_id, 'ece_id' FROM kindergartens WHERE coalesce(ece_id, '') = ''
