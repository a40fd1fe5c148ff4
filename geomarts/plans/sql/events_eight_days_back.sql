SELECT * FROM geo_events WHERE date <= (SELECT max(date) - 8 FROM geo_events)
