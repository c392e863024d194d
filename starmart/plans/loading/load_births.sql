SELECT time_id, city_id, births_count FROM loaded_births WHERE gazetteer = 'staged'
