SELECT * FROM clean_checkins
