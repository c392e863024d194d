SELECT city_ascii, admin_name, country, population, facilities AS facility_count
FROM supply JOIN cities_population ON id = city_id
WHERE country = 'Homeland'
