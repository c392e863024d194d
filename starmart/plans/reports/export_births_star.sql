SELECT time_id, city_id, births_count, calendar_year, calendar_quarter_number,
       c.city, admin_name, c.country, city_ascii || ', ' || c.country AS city_country
FROM latest_births JOIN cities_population c ON id = city_id
