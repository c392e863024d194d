WITH yearly AS (
    SELECT city_id, calendar_year, sum(births_count)::BIGINT AS births FROM latest_births
    WHERE city_id IS NOT NULL AND births_count IS NOT NULL GROUP BY ALL
)
SELECT y.*, h.time_id AS population_time_id, population,
       (round(100000 * births / population)::BIGINT * 0.01)::DECIMAL(24,2) AS birth_rate
FROM yearly y LEFT JOIN population_history h
  ON h.city_id = y.city_id AND population > 0 AND time_id ~ '^[0-9]{4}Q[1-4]$'
 AND time_id <= calendar_year || 'Q4'
QUALIFY row_number() OVER (
    PARTITION BY y.city_id, calendar_year ORDER BY time_id DESC, population DESC) = 1
