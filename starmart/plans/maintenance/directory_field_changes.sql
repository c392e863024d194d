WITH cells AS (
    SELECT DISTINCT row_id, column_name, nullif(cell, '') AS cell
    FROM kindergartens
    UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(* EXCLUDE (row_id, ece_id, listed_at))))
)
SELECT row_id, column_name, service AS ece_id, lag(row_id) OVER field AS previous_row_id,
       lag(cell) OVER field AS old_value, cell AS new_value
FROM cells JOIN (SELECT DISTINCT row_id, service FROM listings) USING (row_id)
WHERE service IS NOT NULL
WINDOW field AS (PARTITION BY service, column_name ORDER BY row_id)
QUALIFY previous_row_id IS NOT NULL AND old_value IS DISTINCT FROM new_value
