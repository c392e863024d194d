WITH rolls AS (
    SELECT city_id, age, sum(children)::BIGINT AS enrolled
    FROM (
        SELECT city_id, unnest([0, 1, 2, 3, 4, 5]) AS age,
               unnest([n_age_0, n_age_1, n_age_2, n_age_3, n_age_4, n_age_5]) AS children
        FROM services WHERE city_id IS NOT NULL
    )
    GROUP BY ALL
), cohorts AS (
    SELECT city_id, 2020 - calendar_year AS age, sum(births_count)::BIGINT AS born
    FROM latest_births GROUP BY ALL
)
SELECT city_id, age, enrolled, born,
       (round(10000 * enrolled / nullif(born, 0))::BIGINT * 0.01)::DECIMAL(24,2) AS enrolled_pct
FROM rolls LEFT JOIN cohorts USING (city_id, age)
