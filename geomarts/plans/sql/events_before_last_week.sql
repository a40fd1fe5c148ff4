-- The events up to one week before the last day.
SELECT * FROM geo_events WHERE date <= (SELECT max(date) - 7 FROM geo_events)
