SELECT here.city, here.country, here.time_id,
       sum(near.births_count) FILTER (near.quarter_no < here.quarter_no)::BIGINT AS births_before,
       sum(near.births_count) FILTER (near.quarter_no >= here.quarter_no)::BIGINT AS births_after,
       births_after / births_before AS ratio
FROM latest_births here JOIN latest_births near
  ON near.city = here.city AND near.country = here.country
 AND near.quarter_no BETWEEN here.quarter_no - 4 AND here.quarter_no + 3
GROUP BY here.city, here.country, here.time_id
HAVING count(near.births_count) = 8 AND births_before >= 100
   AND (births_after >= 2 * births_before OR 2 * births_after <= births_before)
