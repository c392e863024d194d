WITH ends AS (
    SELECT '2021Q' || q AS time_id, TIMESTAMP '2021-01-01' + to_months(3 * q::INT) AS next_start
    FROM range(1, 5) quarters(q)
), events AS (
    SELECT service, TIMESTAMP '-infinity' AS changed_at, 0 AS change_id, 'open' AS op, city_name,
           places
    FROM services
    UNION ALL SELECT service, changed_at, change_id, op, city_name, places FROM service_changes
), states AS (
    FROM ends JOIN events ON changed_at < next_start
    QUALIFY row_number() OVER (
        PARTITION BY time_id, service ORDER BY changed_at DESC, change_id DESC) = 1
)
SELECT time_id, city_name, count(*) AS facilities, coalesce(sum(places), 0)::BIGINT AS capacity
FROM states WHERE op <> 'close' AND city_name <> ''
GROUP BY ALL
