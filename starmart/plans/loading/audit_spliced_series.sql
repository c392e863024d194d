WITH headings AS (
    SELECT file_id, name, min(column_no) AS column_no
    FROM (
        SELECT file_id, unnest(names) AS name, generate_subscripts(names, 1) AS column_no
        FROM wide_headers
    )
    WHERE column_no > 1 GROUP BY ALL
), pairs AS (
    SELECT o.file_id, o.name[:-11] AS city, o.column_no AS old_no, n.column_no AS new_no
    FROM headings o JOIN headings n
      ON n.file_id = o.file_id AND n.name = o.name[:-11] || ' (from 2011)'
    WHERE o.name LIKE '% (to 2010)'
), counts AS (
    SELECT p.file_id, p.city, o.line_no, o.births_count AS older, n.births_count AS newer
    FROM pairs p
    LEFT JOIN wide_cells o ON o.file_id = p.file_id AND o.column_no = old_no
    LEFT JOIN wide_cells n
      ON n.file_id = p.file_id AND n.column_no = new_no AND n.line_no = o.line_no
)
SELECT file_id, city, count(older) AS from_old, count(newer) FILTER (older IS NULL) AS from_new,
       count(line_no) FILTER (older IS NULL AND newer IS NULL) AS still_null,
       count(*) FILTER (older <> newer) AS conflicts,
       sum(coalesce(older, newer))::BIGINT AS spliced_total,
       arg_min(newer, line_no) FILTER (older IS NULL) / nullif(arg_max(older, line_no), 0)
           AS jump_ratio
FROM counts GROUP BY file_id, city
