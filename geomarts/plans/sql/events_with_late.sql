-- The stored and the late events together.
SELECT * FROM geo_events UNION ALL SELECT * EXCLUDE (received_at) FROM late_events
