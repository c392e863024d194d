SELECT c.*,
       (SELECT count(DISTINCT row_id) FROM births WHERE time_id = c.time_id) AS birth_rows,
       (SELECT count(DISTINCT row_id) FROM earnings WHERE time_id = c.time_id) AS earning_rows
FROM calendar c
