WITH contents (table_name, city_id, measure) AS (
    SELECT 'dim_times', NULL::BIGINT, calendar_year::DECIMAL(38,4) FROM calendar
    UNION ALL SELECT 'dim_gender', NULL, gender_id FROM genders
    UNION ALL SELECT 'dim_cities', id, latitude FROM loaded_cities
    UNION ALL SELECT 'population', id, population FROM loaded_cities
    UNION ALL SELECT 'births', city_id, births_count FROM loaded_births WHERE gazetteer = 'loaded'
    UNION ALL
    SELECT 'earnings', city_id, ordinary_time_weekly FROM loaded_earnings WHERE gazetteer = 'loaded'
    UNION ALL SELECT 'kindergartens', city_id, places FROM warehouse_kindergartens
), names AS (
    SELECT unnest(['dim_times', 'dim_gender', 'dim_cities', 'population', 'births', 'earnings',
                   'kindergartens']) AS table_name
)
SELECT table_name, count(contents.table_name) AS row_count, count(DISTINCT city_id) AS city_count,
       sum(measure) AS measure_total
FROM names LEFT JOIN contents USING (table_name)
GROUP BY table_name
