SELECT file_id, line_no, line, coalesce(fault, 'city') AS reason
FROM parsed_earnings LEFT JOIN city_of_earning USING (city)
WHERE fault IS NOT NULL OR city_id IS NULL
