SELECT table_name, time_id, city_id, gender_id, births_count, ordinary_time_weekly, overtime_weekly
FROM (
    SELECT 'dim_times' AS table_name, time_id FROM calendar_of_any_year
    UNION ALL BY NAME
    SELECT 'births' AS table_name, * FROM births_of_any_year WHERE gazetteer = 'loaded'
    UNION ALL BY NAME
    SELECT 'earnings' AS table_name, * FROM earnings_of_any_year WHERE gazetteer = 'loaded'
)
WHERE time_id IN ('2021Q1', '2021Q2', '2021Q3', '2021Q4')
