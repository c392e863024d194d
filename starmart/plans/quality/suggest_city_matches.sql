-- levenshtein counts bytes, so it only narrows the pairs. Code points are then compared directly.
WITH typed AS (
    SELECT DISTINCT add1_city, trim(city_name, ' ') AS a
    FROM listings ANTI JOIN city_of_listing USING (city_name)
    WHERE a <> ''
), near AS (
    SELECT add1_city, id, population, (a <> b)::INT AS edits
    FROM typed JOIN (SELECT id, population, upper(city_ascii) AS b FROM cities_population)
      ON length(b) BETWEEN length(a) - 1 AND length(a) + 1 AND levenshtein(a, b) <= 4
    WHERE list_bool_or([
        left(a, i) = left(b, i)
        AND (substr(a, i + 2) IN (substr(b, i + 1), substr(b, i + 2))
             OR substr(a, i + 1) = substr(b, i + 2))
        FOR i IN range(length(a) + 1)])
)
SELECT add1_city, count(id) AS candidates,
       first(id ORDER BY edits, population DESC NULLS LAST, id) AS suggested_id, min(edits) AS edits
FROM typed LEFT JOIN near USING (add1_city)
GROUP BY add1_city
