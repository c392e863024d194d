-- Named subqueries shared by the jobs' cross-check SQL (DuckDB).
-- DuckDB divides in floating point. To round a ratio to two places as decimals would, the queries
-- divide whole numbers scaled to hundredths, round that, and multiply by 0.01.
WITH
calendar_of_any_year AS (
    SELECT printf('%04dQ%d', y, q) AS time_id,
           monthname(make_date(2000, 3 * q - 2, 1)) AS start_month_name,
           (3 * q - 2)::INT AS start_month_id,
           monthname(make_date(2000, 3 * q, 1)) AS end_month_name,
           (3 * q)::INT AS end_month_id,
           q::INT AS calendar_quarter_number,
           y::INT AS calendar_year
    FROM range(10000) years(y), range(1, 5) quarters(q)
),
calendar AS (FROM calendar_of_any_year WHERE calendar_year BETWEEN 1991 AND 2020),
genders AS (
    SELECT code::SMALLINT AS gender_id, label
    FROM (VALUES (0, 'NOT KNOWN'), (1, 'MALE'), (2, 'FEMALE'), (9, 'NOT APPLICABLE')) v(code, label)
),

-- The city that each feed's names lead to.
city_of_birth AS (
    SELECT city_ascii AS city, country, min(id) AS city_id FROM cities_population GROUP BY ALL
),
city_of_earning AS (
    SELECT city_ascii AS city, min(id) AS city_id, count(*) AS city_matches
    FROM cities_population WHERE upper(country) = 'HOMELAND' GROUP BY ALL
),
city_of_listing AS (
    SELECT upper(city_ascii) AS city_name, min(id) AS city_id FROM cities_population GROUP BY ALL
),

-- The staged feeds with revisions settled. city_id is null where a name matches nothing.
latest_births AS (
    SELECT b.*, calendar_year, calendar_quarter_number, city_id,
           calendar_year * 4 + calendar_quarter_number - 1 AS quarter_no
    FROM births b JOIN calendar USING (time_id) LEFT JOIN city_of_birth USING (city, country)
    WHERE city IS NOT NULL AND country IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY city, country, time_id ORDER BY row_id DESC) = 1
),
latest_earnings AS (
    SELECT e.*, calendar_year, calendar_quarter_number, gender_id, city_id,
           (ordinary_time_weekly::DECIMAL(24,2) * 100)::HUGEINT
               + (overtime_weekly::DECIMAL(24,2) * 100)::HUGEINT AS cents
    FROM earnings e JOIN calendar USING (time_id) JOIN genders ON label = upper(sex)
    LEFT JOIN city_of_earning USING (city)
    WHERE city IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY city, time_id, gender_id ORDER BY row_id DESC) = 1
),
listings AS (
    SELECT *, upper(add1_city) AS city_name,
           CASE WHEN ece_id ~ '^[\s\v]*[+-]?[0-9]+[\s\v]*$'
                THEN try_cast(ece_id AS BIGINT) END AS service,
           try_cast(regexp_extract(
               COLUMNS('^(all_children|under_2s|age_.|total|european|maori|pacific|asian|other)$'),
               '^[\s\v]*([+-]?[0-9]+)[\s\v]*$', 1) AS INT) AS 'n_\1',
           nullif(regexp_extract(translate(management_telephone, '- ', ''), '^[0-9]{7,}$'), '')
               AS phone,
           nullif(regexp_extract(translate(management_fax, '- ', ''), '^[0-9]{7,}$'), '') AS fax
    FROM kindergartens
),
services AS (
    SELECT *, n_all_children AS places,
           list_sum([n_age_0, n_age_1, n_age_2, n_age_3, n_age_4, n_age_5])::BIGINT AS age_sum
    FROM listings LEFT JOIN city_of_listing USING (city_name)
    WHERE service IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY service ORDER BY row_id DESC) = 1
),
supply AS (
    SELECT city_id, count(*) AS facilities, sum(places)::BIGINT AS capacity
    FROM services WHERE city_id IS NOT NULL GROUP BY ALL
),
service_changes AS (
    SELECT *, upper(add1_city) AS city_name,
           CASE WHEN ece_id ~ '^[\s\v]*[+-]?[0-9]+[\s\v]*$'
                THEN try_cast(ece_id AS BIGINT) END AS service,
           CASE WHEN all_children ~ '^[\s\v]*[+-]?[0-9]+[\s\v]*$'
                THEN try_cast(all_children AS INT) END AS places
    FROM kindergarten_changes
    WHERE op IN ('open', 'update', 'close') AND service IS NOT NULL
),
last_changes AS (
    FROM service_changes
    QUALIFY row_number() OVER (PARTITION BY service ORDER BY changed_at DESC, change_id DESC) = 1
),
child_rows AS (
    SELECT city_id,
           count(*) FILTER (child = 'population') AS population_rows,
           count(*) FILTER (child = 'birth') AS birth_rows,
           count(*) FILTER (child = 'earning') AS earning_rows,
           count(*) FILTER (child = 'kindergarten') AS kindergarten_rows
    FROM (
        SELECT city_id, 'population' AS child FROM population_history
        UNION ALL SELECT city_id, 'birth' FROM births JOIN city_of_birth USING (city, country)
        UNION ALL SELECT city_id, 'earning' FROM earnings JOIN city_of_earning USING (city)
        UNION ALL SELECT city_id, 'kindergarten'
        FROM listings JOIN city_of_listing USING (city_name)
    )
    GROUP BY ALL
),

-- Haversine distances between cities up to half a degree of latitude, or 55 km, apart.
located AS (
    SELECT *, radians(latitude) AS north, radians(longitude) AS east
    FROM cities_population WHERE abs(latitude) <= 90 AND abs(longitude) <= 180
),
distances AS (
    SELECT a.id AS here, b.id AS there,
           2 * 6371 * asin(least(1, sqrt(
               pow(sin((a.north - b.north) / 2), 2)
               + cos(a.north) * cos(b.north) * pow(sin((a.east - b.east) / 2), 2)))) AS km
    FROM located a JOIN located b ON b.latitude BETWEEN a.latitude - 0.5 AND a.latitude + 0.5
),

-- Semicolon files. f is the list of a line's values, or null if its quoting is broken.
semicolon_lines AS (
    SELECT *, CASE WHEN (line || ';') ~ '^(("([^"]|"")*"|[^";]*);)+$' THEN [
               nullif(if(field LIKE '"%', replace(field[2:-2], '""', '"'), field), '')
               FOR field IN regexp_extract_all(line || ';', '("(?:[^"]|"")*"|[^";]*);', 1)] END AS f
    FROM (SELECT *, 'cities' AS feed FROM city_lines
        UNION ALL SELECT *, 'earnings' FROM earnings_lines)
    WHERE line_no > 1
),
loaded_cities AS (
    SELECT try_cast(f[11] AS BIGINT) AS id, f[1] AS city, f[2] AS city_ascii,
           f[2] || ', ' || f[5] AS city_country,
           try_cast(f[3] AS DECIMAL(18,4)) AS latitude,
           try_cast(f[4] AS DECIMAL(18,4)) AS longitude,
           f[5] AS country, f[6] AS iso2, f[7] AS iso3, f[8] AS admin_name, f[9] AS capital,
           try_cast(f[10] AS BIGINT) AS population
    FROM semicolon_lines
    WHERE feed = 'cities' AND len(f) = 11 AND length(city_country) <= 255
      AND f[11] ~ '^[\s\v]*[+-]?[0-9]+[\s\v]*$' AND id IS NOT NULL
      AND (f[10] IS NULL OR f[10] ~ '^[\s\v]*[+-]?[0-9]+[\s\v]*$' AND population IS NOT NULL)
      AND (f[3] IS NULL
           OR f[3] ~ '^[\s\v]*[+-]?[0-9]+(\.[0-9]+)?[\s\v]*$' AND latitude IS NOT NULL)
      AND (f[4] IS NULL
           OR f[4] ~ '^[\s\v]*[+-]?[0-9]+(\.[0-9]+)?[\s\v]*$' AND longitude IS NOT NULL)
      AND coalesce(length(iso2), 0) <= 2 AND coalesce(length(iso3), 0) <= 3
      AND greatest(length(city), length(admin_name), length(capital), 0) <= 255
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY file_id DESC, line_no DESC) = 1
),
parsed_earnings AS (
    SELECT file_id, line_no, line, f[1] AS time_id, f[2] AS city, gender_id,
           CASE WHEN f[4] ~ '^[\s\v]*[+-]?[0-9]+(\.[0-9]+)?[\s\v]*$'
                THEN try_cast(f[4] AS DECIMAL(18,2)) END AS ordinary_time_weekly,
           CASE WHEN f[5] ~ '^[\s\v]*[+-]?[0-9]+(\.[0-9]+)?[\s\v]*$'
                THEN try_cast(f[5] AS DECIMAL(18,2)) END AS overtime_weekly,
           CASE WHEN len(f) IS DISTINCT FROM 5 THEN 'layout'
                WHEN f[4] IS NOT NULL AND ordinary_time_weekly IS NULL THEN 'amount'
                WHEN f[5] IS NOT NULL AND overtime_weekly IS NULL THEN 'amount'
                WHEN calendar.time_id IS NULL THEN 'time'
                WHEN gender_id IS NULL THEN 'sex' END AS fault
    FROM semicolon_lines
    LEFT JOIN calendar ON calendar.time_id = f[1] LEFT JOIN genders ON label = upper(f[3])
    WHERE feed = 'earnings'
),

-- Wide files.
wide_headers AS (
    SELECT file_id, string_split(line, ',') AS names FROM birth_lines WHERE line_no = 1
),
wide_lines AS (
    SELECT file_id, line_no, string_split(line, ',') AS f, names,
           len(f) IS NOT DISTINCT FROM len(names) AS fits
    FROM birth_lines LEFT JOIN wide_headers USING (file_id) WHERE line_no > 1
),
wide_cells AS (
    SELECT file_id, line_no, column_no::INT AS column_no, time_id, city,
           CASE WHEN cell ~ '^[\s\v]*[+-]?[0-9]+[\s\v]*$'
                THEN try_cast(cell AS INT) END AS births_count,
           cell <> '' AND births_count IS NULL AS malformed
    FROM (
        SELECT file_id, line_no, f[1] AS time_id, generate_subscripts(f, 1) AS column_no,
               unnest(f) AS cell, unnest(names) AS city
        FROM wide_lines WHERE fits
    )
    WHERE column_no > 1
),

-- The file loads, against the gazetteer as staged and as loaded from its own files.
gazetteers AS (
    SELECT 'staged' AS gazetteer, id, city_ascii, country FROM cities_population
    UNION ALL SELECT 'loaded', id, city_ascii, country FROM loaded_cities
),
earnings_of_any_year AS (
    SELECT gazetteer, time_id, city_id, gender_id, ordinary_time_weekly, overtime_weekly,
           file_id, line_no
    FROM parsed_earnings JOIN (
        SELECT gazetteer, city_ascii AS city, min(id) AS city_id
        FROM gazetteers WHERE upper(country) = 'HOMELAND' GROUP BY ALL
    ) USING (city)
    WHERE coalesce(fault, 'time') = 'time' AND gender_id IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY gazetteer, time_id, city_id, gender_id ORDER BY file_id DESC, line_no DESC) = 1
),
loaded_earnings AS (FROM earnings_of_any_year SEMI JOIN calendar USING (time_id)),
births_of_any_year AS (
    SELECT gazetteer, time_id, city_id, births_count, calendar_year
    FROM wide_cells JOIN calendar_of_any_year USING (time_id) JOIN (
        SELECT gazetteer, city_ascii, min(id) AS city_id
        FROM gazetteers WHERE country = 'Homeland' GROUP BY ALL
    ) ON city_ascii = regexp_replace(city, ' \((to 2010|from 2011)\)$', '')
    WHERE NOT malformed
    QUALIFY row_number() OVER (
        PARTITION BY gazetteer, time_id, city_id
        ORDER BY file_id DESC, line_no DESC, births_count IS NULL, city LIKE '% (from 2011)',
                 column_no) = 1
),
loaded_births AS (FROM births_of_any_year SEMI JOIN calendar USING (time_id)),
warehouse_kindergartens AS (
    SELECT service, places,
           (SELECT min(id) FROM loaded_cities WHERE upper(city_ascii) = city_name) AS city_id
    FROM services
)
