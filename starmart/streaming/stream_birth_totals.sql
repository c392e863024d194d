SELECT city, country, calendar_year, sum(births_count)::BIGINT AS births,
       count(births_count) AS quarters_observed, max(row_id) AS last_row_id
FROM latest_births GROUP BY ALL
