SELECT date_trunc('week', changed_at)::TIMESTAMP AS week_start,
       if(op IN ('open', 'update', 'close'), op, 'other') AS kind,
       count(*) AS changes, count(*) FILTER (delay > 86400) AS late_changes,
       max(delay) AS max_delay_seconds
FROM (
    SELECT DISTINCT *, floor((epoch_us(received_at) - epoch_us(changed_at)) / 1e6)::BIGINT AS delay
    FROM kindergarten_changes
)
GROUP BY ALL
