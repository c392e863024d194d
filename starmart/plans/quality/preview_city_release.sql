WITH stored AS (
    FROM (SELECT id, COLUMNS(* EXCLUDE (id))::VARCHAR FROM cities_population)
    UNPIVOT INCLUDE NULLS (old_value FOR column_name IN (COLUMNS(* EXCLUDE (id))))
), released AS (
    FROM (SELECT id, COLUMNS(* EXCLUDE (id))::VARCHAR FROM loaded_cities)
    UNPIVOT INCLUDE NULLS (new_value FOR column_name IN (COLUMNS(* EXCLUDE (id))))
)
FROM stored JOIN released USING (id, column_name)
WHERE old_value IS DISTINCT FROM new_value
