WITH sites AS (
    SELECT service, [nullif(regexp_replace(upper(part), '[^\p{L}\p{Nd}]', '', 'g'), '')
                     FOR part IN [org_name, add1_line1, add1_city]] AS site
    FROM services
)
SELECT service AS ece_id, min(service) OVER same_site AS site_id,
       count(*) OVER same_site AS listings
FROM sites
WHERE list_count(site) = 3
WINDOW same_site AS (PARTITION BY site)
QUALIFY listings > 1
