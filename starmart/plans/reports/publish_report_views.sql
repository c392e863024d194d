WITH born AS (FROM loaded_births WHERE gazetteer = 'loaded'),
leaders AS (
    SELECT city, sum(births_count) AS total
    FROM born JOIN loaded_cities ON id = city_id
    WHERE calendar_year = 2020 AND births_count IS NOT NULL
    GROUP BY city, country ORDER BY total DESC, city NULLS LAST, country LIMIT 10
), pay AS (
    SELECT city_id, time_id, sum(cents) AS total, count(cents) AS n,
           lag(total) OVER series AS earlier_total, lag(n) OVER series AS earlier_n
    FROM (
        SELECT *, ((ordinary_time_weekly::DECIMAL(24,2) + overtime_weekly) * 100)::HUGEINT AS cents
        FROM loaded_earnings WHERE gazetteer = 'loaded'
    )
    GROUP BY city_id, time_id
    WINDOW series AS (PARTITION BY city_id ORDER BY time_id)
), figures (view_name, city_id, time_id, figure) AS (
    SELECT 'salary_analyse', city_id, time_id,
           round(10000 * total * earlier_n / nullif(earlier_total * n, 0))::BIGINT * 0.01 - 100
    FROM pay WHERE time_id >= '2016Q1'
    UNION ALL
    SELECT 'population_kindergarten_analyse', city_id, 'all', count(*)
    FROM warehouse_kindergartens JOIN loaded_cities ON id = city_id
    WHERE country = 'Homeland' GROUP BY city_id
    UNION ALL
    SELECT 'analysis_of_free_places', city_id, 'all',
           round(10000 * sum(places) / nullif(sum(births_count), 0))::BIGINT * 0.01
    FROM born JOIN warehouse_kindergartens USING (city_id)
    WHERE calendar_year >= 2016 GROUP BY city_id HAVING count(births_count) > 0
)
SELECT view_name, city_ascii AS city, time_id, figure::DECIMAL(24,2) AS figure
FROM figures JOIN loaded_cities ON id = city_id
UNION ALL SELECT 'births_analyse', city, 'all', total::DECIMAL(24,2) FROM leaders
