WITH RECURSIVE successors AS (
    SELECT old_id, arg_max(new_id, change_id) AS new_id FROM city_changes
    WHERE op = 'rekey' AND old_id IS NOT NULL AND new_id IS NOT NULL
    GROUP BY old_id
), walks AS (
    SELECT id AS old_id, id AS final_id
    FROM cities_population ANTI JOIN successors s ON s.old_id = id
    UNION ALL SELECT s.old_id, w.final_id FROM walks w JOIN successors s ON s.new_id = w.old_id
)
SELECT final_id AS city_id, time_id, population, old_id AS retired_id
FROM population_history h JOIN walks ON old_id = h.city_id
WHERE old_id NOT IN (SELECT id FROM cities_population)
