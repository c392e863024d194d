WITH recent AS (
    SELECT city_id, sum(births_count)::BIGINT AS births FROM latest_births
    WHERE calendar_year >= 2019 AND country = 'Homeland' AND city_id IS NOT NULL
      AND births_count IS NOT NULL
    GROUP BY ALL
), offered AS (
    SELECT r.city_id, births, count(service) AS providers,
           coalesce(sum(n_under_2s), 0)::BIGINT AS places
    FROM recent r LEFT JOIN services s ON s.city_id = r.city_id AND n_under_2s > 0
    GROUP BY ALL
)
SELECT *, births - places AS shortfall,
       (round(10000 * places / nullif(births, 0))::BIGINT * 0.01)::DECIMAL(24,2) AS coverage_pct
FROM offered
