SELECT constraint_name, missing_value, count(*) AS row_count
FROM (
    SELECT 'births_time' AS constraint_name, time_id AS missing_value
    FROM births ANTI JOIN calendar USING (time_id)
    UNION ALL SELECT 'earnings_time', time_id FROM earnings ANTI JOIN calendar USING (time_id)
    UNION ALL
    SELECT 'population_time', time_id FROM population_history ANTI JOIN calendar USING (time_id)
    UNION ALL
    SELECT 'population_city', city_id::VARCHAR
    FROM population_history ANTI JOIN cities_population ON id = city_id
    UNION ALL SELECT 'earnings_sex', sex FROM earnings ANTI JOIN genders ON label = upper(sex)
)
WHERE missing_value IS NOT NULL
GROUP BY ALL
