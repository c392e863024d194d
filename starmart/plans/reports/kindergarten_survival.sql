WITH steps AS (
    SELECT try_cast(ece_id AS BIGINT) AS service, op, add1_city, changed_at::DATE AS day,
           rank() OVER (ORDER BY changed_at, change_id, feed) AS step
    FROM (SELECT *, 1 AS feed FROM kindergarten_archive
          UNION ALL BY NAME SELECT *, 2 AS feed FROM kindergarten_changes)
    WHERE year(changed_at) < 2022 AND ece_id ~ '^[\s\v]*[+-]?[0-9]+[\s\v]*$' AND service IS NOT NULL
), firsts AS (
    FROM steps WHERE op = 'open' QUALIFY row_number() OVER (PARTITION BY service ORDER BY step) = 1
), lives AS (
    SELECT admin_name, coalesce(min(c.day), DATE '2022-01-01') - o.day AS days,
           count(c.day) > 0 AS ended
    FROM firsts o
    JOIN city_of_listing ON city_name = upper(o.add1_city) JOIN cities_population ON id = city_id
    LEFT JOIN steps c ON c.service = o.service AND c.op = 'close' AND c.step > o.step
    WHERE year(o.day) >= 2009 AND country = 'Homeland'
    GROUP BY o.service, admin_name, o.day
), factors AS (
    -- One life at a time, closures first: each leaves all but one of those still followed.
    SELECT *, 1 - ended::INT / row_number() OVER (
               PARTITION BY admin_name ORDER BY days DESC, ended) AS factor
    FROM lives
)
SELECT admin_name, y::INT AS years, count(*) AS opened,
       count(*) FILTER (ended AND days <= 365 * y) AS closed,
       count(*) FILTER (days > 365 * y) AS at_risk,
       product(if(days <= 365 * y, factor, 1)) AS survival
FROM factors, range(1, 14) horizons(y)
GROUP BY admin_name, y
