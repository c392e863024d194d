WITH medians AS (SELECT city, gender_id, median(cents::DOUBLE) AS usual
    FROM latest_earnings GROUP BY ALL)
SELECT city, time_id, gender_id, (cents::BIGINT * 0.01)::DECIMAL(19,2) AS pay,
       cents / usual AS times_median
FROM latest_earnings JOIN medians USING (city, gender_id)
WHERE usual > 0 AND (cents >= 5 * usual OR 5 * cents <= usual)
