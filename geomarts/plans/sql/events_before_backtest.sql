-- The events up to eight weeks before the last day.
SELECT * FROM geo_events WHERE date <= (SELECT max(date) - 56 FROM geo_events)
