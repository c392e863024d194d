WITH figures AS (
    SELECT city, country, calendar_year,
           last(births_count ORDER BY row_id) FILTER (published_at < '2021-04-01') AS known_then,
           last(births_count ORDER BY row_id) AS known_now
    FROM births JOIN calendar USING (time_id)
    WHERE city IS NOT NULL AND country IS NOT NULL
    GROUP BY city, country, calendar_year, time_id
)
SELECT city, country, calendar_year,
       sum(known_then)::BIGINT AS old_births, sum(known_now)::BIGINT AS new_births
FROM figures GROUP BY ALL HAVING old_births IS DISTINCT FROM new_births
