WITH firsts AS (
    FROM (
        SELECT file_id, unnest(names) AS name, generate_subscripts(names, 1) AS column_no
        FROM wide_headers
    )
    WHERE column_no > 1 AND upper(name) NOT IN ('', 'TIME_ID')
    QUALIFY row_number() OVER (PARTITION BY upper(name) ORDER BY file_id, column_no) = 1
)
SELECT file_id, any_value(len(names) - 1) AS names_given, count(name) AS columns_added,
       coalesce(string_agg(name, ',' ORDER BY column_no), '') AS added_names,
       (1 + sum(count(name)) OVER (ORDER BY file_id))::BIGINT AS columns_after
FROM wide_headers LEFT JOIN firsts USING (file_id)
GROUP BY file_id
