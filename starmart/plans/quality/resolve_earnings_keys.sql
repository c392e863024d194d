SELECT DISTINCT row_id, city_id, gender_id, coalesce(c.city_matches, 0) AS city_matches,
       CASE WHEN city IS NULL OR sex IS NULL THEN 'null_label'
            WHEN gender_id IS NULL THEN 'unknown_sex'
            WHEN city_id IS NULL THEN 'unknown_city'
            WHEN c.city_matches > 1 THEN 'ambiguous_city'
            ELSE 'ok' END AS status
FROM earnings LEFT JOIN city_of_earning c USING (city) LEFT JOIN genders ON label = upper(sex)
