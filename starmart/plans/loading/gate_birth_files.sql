WITH faults AS (
    SELECT file_id, 1 AS line_no, 0 AS precedence, 'no_header' AS fault
    FROM wide_lines WHERE names IS NULL
    UNION ALL
    SELECT file_id, 1, 0, 'bad_header' FROM wide_headers
    WHERE list_contains(names, '') OR list_unique([upper(name) FOR name IN names]) < len(names)
    UNION ALL SELECT file_id, line_no, 1, 'field_count' FROM wide_lines WHERE NOT fits
    UNION ALL SELECT file_id, line_no, 2, 'bad_time'
    FROM wide_lines WHERE f[1] = '' OR length(f[1]) > 6
    UNION ALL SELECT file_id, line_no, 3, 'bad_count' FROM wide_cells WHERE malformed
), first_faults AS (
    FROM faults QUALIFY row_number() OVER (PARTITION BY file_id ORDER BY line_no, precedence) = 1
)
SELECT file_id, fault IS NULL AS accepted, line_no AS first_bad_line, fault AS reason,
       if(fault IS NULL, data_lines, 0) AS lines_loaded
FROM (SELECT file_id, count(*) FILTER (line_no > 1) AS data_lines FROM birth_lines GROUP BY ALL)
LEFT JOIN first_faults USING (file_id)
