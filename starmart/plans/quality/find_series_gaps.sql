WITH observed AS (FROM latest_births WHERE births_count IS NOT NULL),
missing AS (
    SELECT s.city, s.country, c.time_id,
           c.calendar_year * 4 + c.calendar_quarter_number
               - row_number() OVER (PARTITION BY s.city, s.country ORDER BY c.time_id) AS stretch
    FROM (SELECT city, country, min(time_id) AS first_quarter FROM observed GROUP BY ALL) s
    JOIN calendar c ON c.time_id > first_quarter
    ANTI JOIN observed o ON o.city = s.city AND o.country = s.country AND o.time_id = c.time_id
)
SELECT city, country, min(time_id) AS gap_start, max(time_id) AS gap_end, count(*)::INT AS quarters,
       max(time_id) = '2020Q4' AS is_trailing
FROM missing GROUP BY city, country, stretch
