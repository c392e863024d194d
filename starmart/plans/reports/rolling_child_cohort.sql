SELECT here.city, here.country, here.time_id, sum(past.births_count)::BIGINT AS cohort,
       count(past.births_count) AS quarters_observed,
       sum(past.births_count) FILTER (here.quarter_no - past.quarter_no < 8)::BIGINT AS under_two
FROM latest_births here JOIN latest_births past
  ON past.city = here.city AND past.country = here.country
 AND here.quarter_no - past.quarter_no BETWEEN 0 AND 19
GROUP BY ALL
