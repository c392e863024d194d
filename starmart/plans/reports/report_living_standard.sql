WITH means AS (
    SELECT city, count(DISTINCT time_id) AS quarters,
           (round(sum(cents) / count(*))::BIGINT * 0.01)::DECIMAL(24,2) AS mean_weekly_pay
    FROM latest_earnings
    WHERE calendar_year = 2020 AND city_id IS NOT NULL AND cents IS NOT NULL GROUP BY city
)
SELECT *, rank() OVER (ORDER BY mean_weekly_pay DESC) AS pay_rank,
       100 * mean_weekly_pay / nullif(avg(mean_weekly_pay) OVER (), 0) AS pay_index
FROM means
