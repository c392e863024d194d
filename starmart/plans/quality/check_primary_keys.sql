WITH keyed (table_name, key_1, key_2, key_3, incomplete, whole_row) AS (
    SELECT 'population_history', time_id, city_id::VARCHAR, NULL,
           time_id IS NULL OR city_id IS NULL, h::VARCHAR
    FROM population_history h
    UNION ALL
    SELECT 'births', time_id, city, country, time_id || city || country IS NULL, b::VARCHAR
    FROM births b
    UNION ALL
    SELECT 'earnings', time_id, city, upper(sex), time_id || city || sex IS NULL, e::VARCHAR
    FROM earnings e
    UNION ALL
    SELECT 'kindergartens', service::VARCHAR, NULL, NULL, service IS NULL, l::VARCHAR
    FROM listings l
)
SELECT table_name, key_1, key_2, key_3, count(*) AS row_count,
       count(DISTINCT whole_row) AS distinct_rows, if(incomplete, 'null_key', 'repeated') AS problem
FROM keyed
GROUP BY table_name, key_1, key_2, key_3, incomplete
HAVING incomplete OR count(*) > 1
