SELECT * EXCLUDE (gazetteer) FROM loaded_earnings WHERE gazetteer = 'staged'
