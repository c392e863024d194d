WITH totals AS (
    SELECT c.city, c.country, calendar_year, sum(births_count)::BIGINT AS total
    FROM latest_births JOIN cities_population c ON c.id = city_id
    WHERE births_count IS NOT NULL GROUP BY ALL
), steps AS (
    SELECT *, lag(total) OVER (PARTITION BY city, country ORDER BY calendar_year) AS earlier,
           round(10000 * (total - earlier) / nullif(earlier, 0))::BIGINT * 0.01 AS change
    FROM totals
), series AS (
    SELECT city, country, max(total) FILTER (calendar_year = 2020) AS current_births,
           list(change::VARCHAR || '%' ORDER BY calendar_year DESC) AS changes
    FROM steps GROUP BY ALL
)
SELECT city, country, current_births, changes[1] AS prev_year1, changes[2] AS prev_year2,
       changes[3] AS prev_year3, changes[4] AS prev_year4, changes[5] AS prev_year5
FROM series WHERE current_births IS NOT NULL
ORDER BY current_births DESC, city NULLS LAST, country NULLS LAST
LIMIT 10
