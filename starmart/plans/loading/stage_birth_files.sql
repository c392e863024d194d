SELECT file_id, count(f) AS data_lines, count(*) FILTER (NOT fits) AS rejected_lines,
       coalesce(sum(len(f) - 1) FILTER (fits), 0)::BIGINT AS cells,
       coalesce(sum(len([1 FOR cell IN f[2:] IF cell = ''])) FILTER (fits), 0)::BIGINT
           AS empty_cells
FROM (SELECT DISTINCT file_id FROM birth_lines) LEFT JOIN wide_lines USING (file_id)
GROUP BY ALL
