SELECT time_id, city_id, gender_id,
       if(line_no IS NULL, s.ordinary_time_weekly, d.ordinary_time_weekly) AS ordinary_time_weekly,
       if(line_no IS NULL, s.overtime_weekly, d.overtime_weekly) AS overtime_weekly,
       CASE WHEN row_id IS NULL THEN 'inserted'
            WHEN line_no IS NULL THEN 'kept'
            WHEN s.ordinary_time_weekly IS DISTINCT FROM d.ordinary_time_weekly THEN 'updated'
            WHEN s.overtime_weekly IS DISTINCT FROM d.overtime_weekly THEN 'updated'
            ELSE 'unchanged' END AS action
FROM (FROM latest_earnings WHERE city_id IS NOT NULL) s
FULL JOIN (FROM loaded_earnings WHERE gazetteer = 'staged') d USING (time_id, city_id, gender_id)
