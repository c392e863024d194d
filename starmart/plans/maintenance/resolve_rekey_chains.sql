-- Walks backwards from the ids that have no successor, so loops are never entered.
WITH RECURSIVE successors AS (
    SELECT old_id, arg_max(new_id, change_id) AS new_id FROM city_changes
    WHERE op = 'rekey' AND old_id IS NOT NULL AND new_id IS NOT NULL
    GROUP BY old_id
), walks AS (
    SELECT old_id, new_id AS final_id, 1::BIGINT AS hops FROM successors
    WHERE new_id NOT IN (SELECT old_id FROM successors)
    UNION ALL
    SELECT s.old_id, w.final_id, w.hops + 1 FROM walks w JOIN successors s ON s.new_id = w.old_id
)
SELECT old_id, final_id, hops,
       CASE WHEN final_id IS NULL THEN 'loop'
            WHEN final_id IN (SELECT id FROM cities_population) THEN 'resolved'
            ELSE 'dangling' END AS status
FROM successors LEFT JOIN walks USING (old_id)
