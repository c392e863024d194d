WITH shares AS (
    SELECT city_id, count(*) AS sites, sum(places) AS owned,
           owned / sum(owned) OVER (PARTITION BY city_id) AS share
    FROM services WHERE city_id IS NOT NULL AND places > 0
    GROUP BY city_id, coalesce(phone, 'service ' || service)
)
SELECT city_id, sum(sites)::BIGINT AS facilities, count(*) AS operators,
       sum(owned)::BIGINT AS capacity,
       max(share) AS top_share, sum(share * share) AS concentration
FROM shares GROUP BY city_id
