SELECT time_id, count(*) FILTER (row_id IS NULL) AS added,
       count(row_id) FILTER (d.births_count IS NOT DISTINCT FROM s.births_count) AS confirmed,
       count(row_id) FILTER (d.births_count IS DISTINCT FROM s.births_count) AS restated,
       coalesce(sum(d.births_count::BIGINT - s.births_count), 0)::BIGINT AS net_change
FROM loaded_births d LEFT JOIN latest_births s USING (time_id, city_id)
WHERE gazetteer = 'staged'
GROUP BY time_id
