SELECT DISTINCT row_id, column_name,
       CASE WHEN NOT column_name ~ '^(ece_id|all_children|under_2s|age_[0-5])$'
                 THEN if(length(cell) > 255, 'too_long', NULL)
            WHEN NOT cell ~ '^[\s\v]*[+-]?[0-9]+[\s\v]*$' THEN 'not_integer'
            WHEN try_cast(cell AS BIGINT) IS NULL THEN 'out_of_range'
            WHEN column_name <> 'ece_id' AND try_cast(cell AS INT) IS NULL THEN 'out_of_range'
       END AS problem,
       length(cell)::INT AS value_length
FROM kindergartens UNPIVOT (cell FOR column_name IN (COLUMNS(* EXCLUDE (row_id, listed_at))))
WHERE cell <> '' AND problem IS NOT NULL
