WITH born AS (
    SELECT city_id AS id, (sum(births_count) FILTER (calendar_year >= 2016))::BIGINT AS children,
           sum(births_count) FILTER (calendar_year = 2015) AS in_2015,
           sum(births_count) FILTER (calendar_year = 2020) AS in_2020
    FROM loaded_births WHERE gazetteer = 'loaded' GROUP BY city_id
), paid AS (
    SELECT city_id AS id, avg(cents) FILTER (gender_id IN (1, 2)) AS pay,
           (round(sum(cents) / count(*))::BIGINT * 0.01)::DECIMAL(24,2) AS mean_weekly_pay,
           100 * mean_weekly_pay / nullif(avg(mean_weekly_pay) OVER (), 0) AS pay_index
    FROM (
        SELECT *, ((ordinary_time_weekly::DECIMAL(24,2) + overtime_weekly) * 100)::HUGEINT AS cents
        FROM loaded_earnings WHERE gazetteer = 'loaded' AND time_id >= '2020Q1'
    )
    WHERE cents IS NOT NULL GROUP BY city_id
), figures AS (
    FROM loaded_cities LEFT JOIN born USING (id) LEFT JOIN paid USING (id) LEFT JOIN (
        SELECT city_id AS id, count(*) AS facilities, sum(places)::BIGINT AS places
        FROM warehouse_kindergartens GROUP BY city_id
    ) USING (id)
    WHERE country = 'Homeland'
), scores AS (
    SELECT id, rank() OVER (ORDER BY coalesce(places, 0) / children)
               + rank() OVER (ORDER BY coalesce(facilities, 0) / population)
               + rank() OVER (ORDER BY in_2020 / in_2015 DESC)
               + rank() OVER (ORDER BY pay DESC) AS score
    FROM figures
    WHERE id IN (SELECT min(id) FROM loaded_cities GROUP BY upper(city_ascii))
      AND population > 0 AND children > 0 AND in_2015 > 0 AND in_2020 + pay IS NOT NULL
)
SELECT id AS city_id, city_ascii, admin_name, if(facilities > 0, children, NULL) AS births,
       if(children IS NULL, NULL, places) AS capacity,
       (round(10000 * places / nullif(children, 0))::BIGINT * 0.01)::DECIMAL(24,2) AS coverage_pct,
       facilities AS facility_count,
       (round(1000000 * facilities / nullif(population, 0))::BIGINT * 0.01)::DECIMAL(24,2)
           AS facilities_per_10000,
       mean_weekly_pay, pay_index, score, place
FROM figures
LEFT JOIN (SELECT *, row_number() OVER (ORDER BY score, id) AS place FROM scores) USING (id)
