WITH quarters AS (
    SELECT city, (calendar_year - 2016) * 4 + calendar_quarter_number - 1 AS x,
           avg(cents) / 100 AS y
    FROM latest_earnings WHERE calendar_year >= 2016 AND cents IS NOT NULL GROUP BY city, x
)
SELECT city, count(*) AS points, regr_slope(y, x) AS slope, regr_intercept(y, x) AS intercept,
       intercept + 23 * slope AS projected_pay
FROM quarters GROUP BY city HAVING points >= 8
