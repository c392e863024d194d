WITH compared AS (
    SELECT id, s.id IS NOT NULL AS is_stored, r.id IS NOT NULL AS is_released,
           if(r.id IS NULL, s.city_ascii || ', ' || s.country, r.city_country) AS label,
           concat_ws(',',
               if(s.city IS DISTINCT FROM r.city, 'city', NULL),
               if(s.city_ascii IS DISTINCT FROM r.city_ascii, 'city_ascii', NULL),
               if(s.latitude IS DISTINCT FROM r.latitude, 'latitude', NULL),
               if(s.longitude IS DISTINCT FROM r.longitude, 'longitude', NULL),
               if(s.country IS DISTINCT FROM r.country, 'country', NULL),
               if(s.iso2 IS DISTINCT FROM r.iso2, 'iso2', NULL),
               if(s.iso3 IS DISTINCT FROM r.iso3, 'iso3', NULL),
               if(s.admin_name IS DISTINCT FROM r.admin_name, 'admin_name', NULL),
               if(s.capital IS DISTINCT FROM r.capital, 'capital', NULL)) AS differences
    FROM cities_population s FULL JOIN loaded_cities r USING (id)
)
SELECT id,
       CASE WHEN NOT is_stored THEN 'inserted' WHEN NOT is_released THEN 'absent'
            WHEN differences = '' THEN 'unchanged' ELSE 'updated' END AS action,
       if(action = 'updated', differences, NULL) AS changed_columns, label AS city_country
FROM compared
