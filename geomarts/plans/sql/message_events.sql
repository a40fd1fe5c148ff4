SELECT event.message_from AS message_from, event.message_ts AS message_ts,
    event.message_id AS message_id, date, lat, lon
FROM geo_events
WHERE event_type = 'message'
