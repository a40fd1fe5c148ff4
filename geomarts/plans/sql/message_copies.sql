-- Every message with a sender and a valid position, copies included, with its nearest city.
-- uses: position_cities
SELECT event.message_id AS message_id, event.message_ts AS message_ts,
    event.message_from AS user_id, lat AS event_lat, lon AS event_lon,
    city, city_lat, city_lon, distance_km, date, timezone
FROM geo_events JOIN position_cities USING (lat, lon)
WHERE event_type = 'message' AND event.message_from IS NOT NULL
