SELECT old_id AS city_id,
       CASE WHEN old_id NOT IN (SELECT id FROM cities_population) THEN 'unknown'
            WHEN c.city_id IS NOT NULL THEN 'blocked'
            ELSE 'deleted' END AS status,
       coalesce(COLUMNS('.*_rows'), 0) AS '\0'
FROM (SELECT DISTINCT old_id FROM city_changes WHERE op = 'delete' AND old_id IS NOT NULL)
LEFT JOIN child_rows c ON c.city_id = old_id
