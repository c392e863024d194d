SELECT admin_name, calendar_year, gender_id, count(*) AS row_count,
       sum(ordinary_time_weekly)::DECIMAL(28,2) AS ordinary_total,
       sum(overtime_weekly)::DECIMAL(28,2) AS overtime_total,
       (round((overtime_total * 1000000)::HUGEINT
           / nullif(ordinary_total * 100, 0)::HUGEINT)::BIGINT
           * 0.01)::DECIMAL(24,2) AS overtime_pct
FROM latest_earnings JOIN cities_population ON id = city_id
WHERE cents IS NOT NULL
GROUP BY admin_name, calendar_year, gender_id
