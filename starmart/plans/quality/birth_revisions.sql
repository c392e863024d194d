WITH figures AS (
    SELECT time_id, count(*) AS versions,
           first(births_count ORDER BY row_id)::BIGINT AS earliest,
           last(births_count ORDER BY row_id)::BIGINT AS latest,
           last(published_at ORDER BY row_id)::DATE - first(published_at ORDER BY row_id)::DATE
               AS delay
    FROM (SELECT DISTINCT * FROM births)
    WHERE city IS NOT NULL AND country IS NOT NULL AND time_id ~ '^[0-9]{4}Q[1-4]$'
    GROUP BY city, country, time_id
)
SELECT time_id, count(*) AS figures, count(*) FILTER (versions > 1) AS revised,
       count(earliest) FILTER (latest IS NULL) AS withdrawn,
       coalesce(sum(latest - earliest), 0)::BIGINT AS net_change,
       coalesce(sum(abs(latest - earliest)), 0)::BIGINT AS absolute_change,
       max(delay) FILTER (versions > 1)::INT AS max_delay_days
FROM figures GROUP BY time_id
