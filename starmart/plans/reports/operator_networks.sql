WITH RECURSIVE links AS (
    SELECT phone AS here, fax AS there FROM services WHERE phone <> fax
    UNION SELECT fax, phone FROM services WHERE phone <> fax
), reach AS (
    SELECT DISTINCT coalesce(phone, fax) AS origin, coalesce(phone, fax) AS number FROM services
    UNION SELECT origin, there FROM reach JOIN links ON here = number
), labels AS (
    SELECT origin, min(number) AS label FROM reach GROUP BY origin
)
SELECT service AS ece_id, min(service) OVER network AS network_id,
       count(*) OVER network AS network_size,
       coalesce(sum(places) OVER network, 0)::BIGINT AS network_capacity
FROM services LEFT JOIN labels ON origin = coalesce(phone, fax)
WINDOW network AS (PARTITION BY coalesce(label, 'service ' || service))
