WITH towns AS (
    SELECT admin_name, pay, 10000 * coalesce(facilities, 0) / population AS density
    FROM (
        SELECT city_id, sum(cents) / (100 * count(*)) AS pay FROM latest_earnings
        WHERE calendar_year = 2020 AND cents IS NOT NULL GROUP BY city_id
    )
    LEFT JOIN supply USING (city_id) JOIN cities_population ON id = city_id
    WHERE population > 0 AND admin_name IS NOT NULL
)
SELECT admin_name, count(*) AS cities, avg(pay) AS mean_pay, avg(density) AS mean_density,
       if(count(DISTINCT pay) > 1 AND count(DISTINCT density) > 1, corr(pay, density), NULL)
           AS correlation
FROM towns GROUP BY admin_name HAVING cities >= 3
