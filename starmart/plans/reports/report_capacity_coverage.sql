WITH recent AS (
    SELECT city_id, sum(births_count)::BIGINT AS births FROM latest_births
    WHERE calendar_year >= 2016 AND births_count IS NOT NULL GROUP BY ALL
)
SELECT city_ascii, admin_name, country, births, capacity,
       (round(10000 * capacity / nullif(births, 0))::BIGINT * 0.01)::DECIMAL(24,2) AS coverage_pct
FROM recent JOIN supply USING (city_id) JOIN cities_population ON id = city_id
