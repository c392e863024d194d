WITH born AS (
    SELECT city_id, sum(births_count) FILTER (calendar_year = 2020)::BIGINT AS births,
           sum(births_count) FILTER (calendar_year = 2019) AS earlier,
           sum(births_count) FILTER (calendar_year >= 2016)::BIGINT AS children
    FROM latest_births GROUP BY city_id
), paid AS (
    SELECT city_id, round(sum(cents) / count(cents))::BIGINT AS mean_cents
    FROM latest_earnings WHERE calendar_year = 2020 GROUP BY city_id
), towns AS (
    SELECT id, city_ascii, admin_name, population, births, earlier, children, mean_cents,
           coalesce(facilities, 0) AS facilities, coalesce(capacity, 0) AS capacity
    FROM cities_population LEFT JOIN born b ON b.city_id = id LEFT JOIN paid p ON p.city_id = id
    LEFT JOIN supply s ON s.city_id = id
    WHERE country = 'Homeland'
)
SELECT id AS city_id, city_ascii, admin_name, population, births,
       (round(10000 * (births - earlier) / nullif(earlier, 0))::BIGINT * 0.01)::DECIMAL(24,2)
           AS births_change_pct,
       children, facilities, capacity,
       (round(10000 * capacity / nullif(children, 0))::BIGINT * 0.01)::DECIMAL(24,2)
           AS coverage_pct,
       (round(1000000 * facilities / nullif(population, 0))::BIGINT * 0.01)::DECIMAL(24,2)
           AS facilities_per_10000,
       (mean_cents * 0.01)::DECIMAL(24,2) AS mean_weekly_pay
FROM towns
