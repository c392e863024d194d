WITH growth AS (
    SELECT city_id,
           sum(births_count) FILTER (calendar_year = 2015)::BIGINT AS births_2015,
           sum(births_count) FILTER (calendar_year = 2020)::BIGINT AS births_2020,
           (round(10000 * (births_2020 - births_2015) / nullif(births_2015, 0))::BIGINT * 0.01)
               ::DECIMAL(24,2) AS growth_pct
    FROM latest_births WHERE calendar_year IN (2015, 2020)
    GROUP BY city_id HAVING count(births_count) = 8 AND births_2015 > 0
)
SELECT city_id, country, admin_name,
       (row_number() OVER (PARTITION BY country, admin_name ORDER BY growth_pct DESC, id))::INT
           AS place,
       births_2015, births_2020, growth_pct
FROM growth JOIN cities_population ON id = city_id
QUALIFY place <= 3
