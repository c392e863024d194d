WITH events (service, moment, precedence, number, is_open, city_name, capacity) AS (
    SELECT service, listed_at, 0, row_id, true, nullif(city_name, ''), n_all_children
    FROM listings WHERE service IS NOT NULL
    UNION ALL
    SELECT service, changed_at, 1, change_id, op <> 'close',
           if(op = 'close', NULL, nullif(city_name, '')), if(op = 'close', NULL, places)
    FROM service_changes
), counted AS (
    FROM events
    QUALIFY row_number() OVER (PARTITION BY service, moment
        ORDER BY precedence DESC, number DESC) = 1
), starts AS (
    FROM counted
    WINDOW life AS (PARTITION BY service ORDER BY moment)
    QUALIFY is_open IS DISTINCT FROM lag(is_open) OVER life
         OR city_name IS DISTINCT FROM lag(city_name) OVER life
         OR capacity IS DISTINCT FROM lag(capacity) OVER life
)
SELECT service AS ece_id, (row_number() OVER life)::INT AS version, moment AS valid_from,
       lead(moment) OVER life AS valid_to, is_open, city_name, capacity
FROM starts
WINDOW life AS (PARTITION BY service ORDER BY moment)
