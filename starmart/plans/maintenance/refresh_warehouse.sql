WITH sides AS (SELECT unnest([false, true]) AS merged),
born AS (
    FROM sides, (
        SELECT time_id, city_id, births_count, calendar_year, false AS fed
        FROM loaded_births WHERE gazetteer = 'loaded'
        UNION ALL
        SELECT time_id, min(id), births_count, calendar_year, true
        FROM latest_births b JOIN loaded_cities c ON city_ascii = b.city AND c.country = b.country
        GROUP BY b.city, b.country, time_id, births_count, calendar_year)
    WHERE merged OR NOT fed
    QUALIFY fed = max(fed) OVER (PARTITION BY merged, time_id, city_id)
), paid AS (
    FROM sides, (
        SELECT time_id, city_id, gender_id, false AS fed,
               ((ordinary_time_weekly::DECIMAL(24,2) + overtime_weekly) * 100)::HUGEINT AS cents
        FROM loaded_earnings WHERE gazetteer = 'loaded'
        UNION ALL
        SELECT time_id, min(id), gender_id, true, cents
        FROM latest_earnings e JOIN loaded_cities ON city_ascii = e.city
        WHERE upper(country) = 'HOMELAND' GROUP BY e.city, time_id, gender_id, cents)
    WHERE merged OR NOT fed
    QUALIFY fed = max(fed) OVER (PARTITION BY merged, time_id, city_id, gender_id)
), sites AS (
    SELECT merged, places, city_id FROM sides, warehouse_kindergartens
    WHERE NOT merged OR service NOT IN (SELECT service FROM last_changes)
    UNION ALL
    SELECT true, places, (SELECT min(id) FROM loaded_cities WHERE upper(city_ascii) = city_name)
    FROM last_changes WHERE op <> 'close'
), pay AS (
    SELECT merged, city_id, time_id, sum(cents) AS total, count(cents) AS n,
           lag(total) OVER series AS earlier_total, lag(n) OVER series AS earlier_n
    FROM paid GROUP BY merged, city_id, time_id
    WINDOW series AS (PARTITION BY merged, city_id ORDER BY time_id)
), figures (merged, view_name, city, country, time_id, figure) AS (
    SELECT merged, 'births_analyse', city, country, 'all', sum(births_count)::DECIMAL(24,2)
    FROM born JOIN loaded_cities ON id = city_id
    WHERE calendar_year = 2020 AND births_count IS NOT NULL GROUP BY merged, city, country
    QUALIFY row_number() OVER (
        PARTITION BY merged ORDER BY sum(births_count) DESC, city NULLS LAST, country) <= 10
    UNION ALL
    SELECT merged, 'salary_analyse', city_ascii, NULL, time_id,
           round(10000 * total * earlier_n / nullif(earlier_total * n, 0))::BIGINT * 0.01 - 100
    FROM pay JOIN loaded_cities ON id = city_id WHERE time_id >= '2016Q1'
    UNION ALL
    SELECT merged, 'population_kindergarten_analyse', city_ascii, country, 'all', count(*)
    FROM sites JOIN loaded_cities ON id = city_id WHERE country = 'Homeland' GROUP BY ALL
    UNION ALL
    SELECT merged, 'analysis_of_free_places', city_ascii, country, 'all',
           round(10000 * sum(places) / nullif(sum(births_count), 0))::BIGINT * 0.01
    FROM born JOIN sites USING (merged, city_id) JOIN loaded_cities ON id = city_id
    WHERE calendar_year >= 2016 GROUP BY ALL HAVING count(births_count) > 0
)
SELECT view_name, city, country, time_id,
       (max(figure) FILTER (NOT merged))::DECIMAL(24,2) AS old_figure,
       (max(figure) FILTER (merged))::DECIMAL(24,2) AS new_figure,
       CASE WHEN bool_and(merged) THEN 'added'
            WHEN NOT bool_or(merged) THEN 'removed'
            WHEN old_figure IS DISTINCT FROM new_figure THEN 'changed'
            ELSE 'same' END AS status
FROM figures GROUP BY view_name, city, country, time_id
