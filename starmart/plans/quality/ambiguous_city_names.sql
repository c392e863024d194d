WITH shared AS (
    SELECT upper(city_ascii) AS name_key, count(*) AS candidates,
           string_agg(id, ',' ORDER BY id) AS candidate_ids, min(id) AS chosen_id,
           coalesce(min(id) FILTER (country = 'Homeland') > min(id), false) AS home_loses
    FROM cities_population WHERE city_ascii IS NOT NULL
    GROUP BY name_key HAVING candidates > 1
)
SELECT *, (SELECT count(*) FROM services WHERE city_name = name_key) AS facility_count FROM shared
