WITH requests AS (
    SELECT DISTINCT old_id, new_id FROM city_changes
    WHERE op = 'rekey' AND old_id IS NOT NULL AND new_id IS NOT NULL
), vetted AS (
    SELECT *, CASE WHEN old_id NOT IN (SELECT id FROM cities_population) THEN 'unknown'
                   WHEN new_id IN (SELECT id FROM cities_population) THEN 'taken'
                   WHEN count(*) OVER (PARTITION BY old_id) > 1 THEN 'conflict'
                   WHEN count(*) OVER (PARTITION BY new_id) > 1 THEN 'conflict'
                   ELSE 'applied' END AS status
    FROM requests
)
SELECT old_id, new_id, status, coalesce(COLUMNS('.*_rows'), 0) AS '\0'
FROM vetted LEFT JOIN child_rows ON city_id = old_id AND status = 'applied'
