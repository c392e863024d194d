SELECT city, country, calendar_year,
       max(births_count) FILTER (calendar_quarter_number = 1) AS q1,
       max(births_count) FILTER (calendar_quarter_number = 2) AS q2,
       max(births_count) FILTER (calendar_quarter_number = 3) AS q3,
       max(births_count) FILTER (calendar_quarter_number = 4) AS q4,
       sum(births_count)::BIGINT AS births,
       if(count(births_count) = 4,
          first(calendar_quarter_number ORDER BY births_count DESC, time_id), NULL) AS peak_quarter
FROM latest_births GROUP BY city, country, calendar_year
