FROM calendar_of_any_year
WHERE calendar_year BETWEEN 2021 AND (
    SELECT max(calendar_year) FROM calendar_of_any_year
    WHERE time_id IN (SELECT time_id FROM births UNION SELECT time_id FROM earnings)
)
