WITH figures AS (
    SELECT city, country, time_id, max(row_id) AS winner,
           last(births_count ORDER BY row_id) AS latest,
           max(row_id) FILTER (published_at < '2020-07-01') AS stored_id,
           last(births_count ORDER BY row_id) FILTER (published_at < '2020-07-01') AS stored_count
    FROM births
    WHERE city IS NOT NULL AND country IS NOT NULL AND time_id ~ '^[0-9]{4}Q[1-4]$'
    GROUP BY ALL
)
SELECT city, country, time_id, winner AS row_id, latest AS births_count,
       CASE WHEN stored_id IS NULL THEN 'inserted' WHEN stored_id < winner THEN 'updated'
            ELSE 'kept' END AS action,
       if(stored_id < winner, stored_count, NULL) AS previous_count
FROM figures
