WITH quarters AS (
    SELECT city, time_id, sum(cents) AS total, count(cents) AS n,
           lag(total) OVER series AS earlier_total, lag(n) OVER series AS earlier_n
    FROM latest_earnings WHERE city_id IS NOT NULL
    GROUP BY city, time_id
    WINDOW series AS (PARTITION BY city ORDER BY time_id)
)
SELECT time_id, city AS city_ascii,
       (round(10000 * total * earlier_n / nullif(earlier_total * n, 0))::BIGINT * 0.01 - 100)
           ::DECIMAL(24,2) AS percent_avg_salary
FROM quarters WHERE time_id >= '2016Q1'
