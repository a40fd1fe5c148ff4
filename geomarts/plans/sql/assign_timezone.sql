-- uses: known_zones
WITH nearest AS (
    SELECT p.lat, p.lon,
        min({km: haversine_km(p.lat, p.lon, a.lat, a.lon), id: anchor_id}).id AS anchor_id
    FROM (SELECT DISTINCT lat, lon FROM geo_events WHERE abs(lat) <= 90 AND abs(lon) <= 180) p
    JOIN zone_anchors a ON timezone IS NOT NULL AND abs(a.lat) <= 90 AND abs(a.lon) <= 180
    GROUP BY ALL
)
SELECT date, e.lat, e.lon, event.message_ts AS message_ts, anchor_id, timezone,
    timezone(known_zone, timezone('UTC', event.message_ts)) AS local_time
FROM geo_events e
LEFT JOIN nearest USING (lat, lon)
LEFT JOIN zone_anchors USING (anchor_id)
LEFT JOIN known_zones ON known_zone = timezone
