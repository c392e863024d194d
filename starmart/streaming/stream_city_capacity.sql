SELECT city_id, count(*) AS facilities, coalesce(sum(places), 0)::BIGINT AS capacity
FROM (
    SELECT city_name, places FROM services ANTI JOIN last_changes USING (service)
    UNION ALL SELECT city_name, places FROM last_changes WHERE op <> 'close'
)
JOIN city_of_listing USING (city_name)
GROUP BY city_id
