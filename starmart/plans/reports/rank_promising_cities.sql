WITH born AS (
    SELECT city, sum(births_count) FILTER (calendar_year >= 2016) AS children,
           sum(births_count) FILTER (calendar_year = 2015) AS in_2015,
           sum(births_count) FILTER (calendar_year = 2020) AS in_2020
    FROM latest_births WHERE country = 'Homeland' GROUP BY city
), paid AS (
    SELECT city, sum(cents) / count(*) AS pay FROM latest_earnings
    WHERE calendar_year = 2020 AND gender_id IN (1, 2) AND cents IS NOT NULL GROUP BY city
), ranks AS (
    SELECT id AS city_id, city_ascii,
           rank() OVER (ORDER BY coalesce(capacity, 0) / children) AS coverage_rank,
           rank() OVER (ORDER BY coalesce(facilities, 0) / population) AS density_rank,
           rank() OVER (ORDER BY in_2020 / in_2015 DESC) AS growth_rank,
           rank() OVER (ORDER BY pay DESC) AS pay_rank
    FROM cities_population c
    JOIN born ON born.city = city_ascii JOIN paid ON paid.city = city_ascii
    LEFT JOIN supply s ON s.city_id = id
    WHERE country = 'Homeland' AND id IN (SELECT city_id FROM city_of_listing)
      AND population > 0 AND children > 0 AND in_2015 > 0 AND in_2020 IS NOT NULL
)
SELECT *, coverage_rank + density_rank + growth_rank + pay_rank AS score,
       row_number() OVER (ORDER BY score, city_id) AS place
FROM ranks
