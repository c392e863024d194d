WITH totals AS (
    SELECT city, country, calendar_year, sum(births_count)::BIGINT AS births,
           count(*) AS quarters_observed
    FROM latest_births WHERE births_count IS NOT NULL GROUP BY ALL
), looking_back AS (
    SELECT *,
           list_reverse(list(births) OVER (PARTITION BY city, country ORDER BY calendar_year)) AS b
    FROM totals
), compared AS (
    SELECT * EXCLUDE (b),
           [(round(10000 * (b[i] - b[i + 1]) / nullif(b[i + 1], 0))::BIGINT * 0.01)::DECIMAL(24,2)
            FOR i IN range(1, 6)] AS c
    FROM looking_back
)
SELECT * EXCLUDE (c), c[1] AS change_1, c[2] AS change_2, c[3] AS change_3, c[4] AS change_4,
       c[5] AS change_5
FROM compared
