SELECT * FROM geo_events WHERE date <= (SELECT max(date) - 1 FROM geo_events)
