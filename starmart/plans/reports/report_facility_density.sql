SELECT city_ascii, admin_name, country, population, facilities AS facility_count,
       (round(1000000 * facilities / nullif(population, 0))::BIGINT * 0.01)::DECIMAL(24,2)
           AS facilities_per_10000
FROM supply JOIN cities_population ON id = city_id
WHERE country = 'Homeland'
