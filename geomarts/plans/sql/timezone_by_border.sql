-- uses: position_areas, known_zones
SELECT date, lat, lon, event.message_ts AS message_ts, area_id, timezone,
    timezone(known_zone, timezone('UTC', event.message_ts)) AS local_time
FROM geo_events
LEFT JOIN position_areas USING (lat, lon)
LEFT JOIN known_zones ON known_zone = timezone
