SELECT calendar_year,
       ['region', 'country', NULL, 'all'][grouping(c.country, admin_name) + 1] AS grain,
       c.country, admin_name, sum(births_count)::BIGINT AS births, count(DISTINCT id) AS cities
FROM latest_births JOIN cities_population c ON id = city_id
WHERE births_count IS NOT NULL
GROUP BY calendar_year, ROLLUP (c.country, admin_name)
