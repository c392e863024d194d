SELECT city_id, count(*) AS facilities, sum(places)::BIGINT AS capacity,
       sum(age_sum)::BIGINT AS enrolled, sum(greatest(places - age_sum, 0))::BIGINT AS free_places,
       count(*) FILTER (age_sum > places) AS overfull,
       (round(10000 * enrolled / nullif(capacity, 0))::BIGINT * 0.01)::DECIMAL(24,2)
           AS occupancy_pct
FROM services
WHERE city_id IS NOT NULL AND places IS NOT NULL AND age_sum IS NOT NULL
GROUP BY city_id
