WITH totals AS (
    SELECT here AS city_id, count(*) AS cities, coalesce(sum(population), 0)::BIGINT AS population,
           coalesce(sum(capacity), 0)::BIGINT AS capacity
    FROM distances JOIN cities_population ON id = there LEFT JOIN supply s ON s.city_id = there
    WHERE km <= 25 AND here IN (SELECT id FROM cities_population WHERE country = 'Homeland')
    GROUP BY here
)
SELECT *, (round(100000 * capacity / nullif(population, 0))::BIGINT * 0.01)::DECIMAL(24,2)
              AS places_per_1000
FROM totals
