SELECT source, city_name, count(DISTINCT row_id) AS row_count, min(row_id) AS first_row_id
FROM (
    SELECT 'births' AS source, city AS city_name, row_id
    FROM births ANTI JOIN city_of_birth USING (city, country)
    UNION ALL SELECT 'earnings', city, row_id FROM earnings ANTI JOIN city_of_earning USING (city)
    UNION ALL
    SELECT 'kindergartens', add1_city, row_id
    FROM listings ANTI JOIN city_of_listing USING (city_name)
)
WHERE city_name <> ''
GROUP BY ALL
