SELECT city, time_id, births_count,
       (round(sum(cents) / count(cents))::BIGINT * 0.01)::DECIMAL(24,2) AS mean_pay
FROM latest_births JOIN latest_earnings USING (city, time_id)
WHERE country = 'Homeland'
GROUP BY city, time_id, births_count
