-- The outer join keeps one all-null row, so that an empty table still names its columns.
SELECT column_name, count(row_id) AS row_count,
       count(row_id) FILTER (cell IS NULL) AS nulls_before,
       count(row_id) FILTER (cell = '') AS blanks_changed,
       count(row_id) FILTER (nullif(cell, '') IS NULL) AS nulls_after,
       count(row_id) FILTER (cell ~ '^ +$') AS spaces_kept
FROM (SELECT k.* FROM range(1) LEFT JOIN kindergartens k ON true)
UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(* EXCLUDE (row_id, listed_at))))
GROUP BY ALL
