SELECT service AS ece_id, city_id, places AS capacity, count(*) OVER town AS peers,
       rank() OVER (PARTITION BY city_id ORDER BY places DESC) AS size_rank,
       avg(places) OVER town AS city_mean, median(places::DOUBLE) OVER town AS city_median
FROM services
WHERE city_id IS NOT NULL AND places IS NOT NULL
WINDOW town AS (PARTITION BY city_id)
