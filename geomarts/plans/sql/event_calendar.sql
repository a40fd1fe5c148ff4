-- Every date from the first to the last of the events.
SELECT unnest(generate_series(min(date), max(date), INTERVAL 1 DAY))::DATE AS date FROM geo_events
