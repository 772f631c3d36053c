SELECT * FROM stored_properties WHERE district = 'BIRMINGHAM'
