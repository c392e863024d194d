-- Forms the pairs that the job only counts.
WITH paired AS (
    SELECT city_id, sum(births_count)::BIGINT AS births, sum(places)::BIGINT AS capacity
    FROM latest_births JOIN services USING (city_id)
    WHERE calendar_year >= 2016 GROUP BY ALL
)
SELECT city_ascii, admin_name, country, births, capacity,
       (round(10000 * capacity / nullif(births, 0))::BIGINT * 0.01)::DECIMAL(24,2) AS coverage_pct
FROM paired JOIN cities_population ON id = city_id
WHERE births IS NOT NULL
