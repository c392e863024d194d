SELECT city, m.calendar_year, count(*) AS quarters,
       (round(sum(m.cents) / count(*))::BIGINT * 0.01)::DECIMAL(24,2) AS male_pay,
       (round(sum(f.cents) / count(*))::BIGINT * 0.01)::DECIMAL(24,2) AS female_pay,
       (round(10000 * sum(m.cents - f.cents) / nullif(sum(m.cents), 0))::BIGINT * 0.01)
           ::DECIMAL(24,2) AS gap_pct
FROM latest_earnings m JOIN latest_earnings f USING (city, time_id)
WHERE m.gender_id = 1 AND f.gender_id = 2 AND m.cents + f.cents IS NOT NULL
GROUP BY city, m.calendar_year
