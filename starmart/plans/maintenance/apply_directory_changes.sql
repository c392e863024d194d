SELECT service AS ece_id, nullif(add1_city, '') AS add1_city, places AS all_children,
       'kept' AS action
FROM services ANTI JOIN last_changes USING (service)
UNION ALL
SELECT service, nullif(add1_city, ''), places,
       if(service IN (SELECT service FROM services), 'updated', 'inserted')
FROM last_changes WHERE op <> 'close'
