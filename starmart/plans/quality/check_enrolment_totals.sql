WITH sums AS (
    SELECT service, n_total::BIGINT AS stated, age_sum,
           list_sum([n_european, n_maori, n_pacific, n_asian, n_other])::BIGINT AS group_sum
    FROM services
)
SELECT service AS ece_id, stated AS total, group_sum, age_sum,
       stated - group_sum AS group_excess, stated - age_sum AS age_excess
FROM sums WHERE group_excess <> 0 OR age_excess <> 0
