-- uses: events_closest_city, events_geo_full
SELECT m.message_id, m.user_id, m.city, m.date, count(DISTINCT r.user_id_unified) AS reactors,
    count(DISTINCT r.user_id_unified) FILTER (r.city = m.city) AS local_reactors,
    (min(r.date) - m.date)::INTEGER AS days_to_first,
    max(CASE WHEN abs(r.lat) <= 90 AND abs(r.lon) <= 180
        THEN haversine_km(m.event_lat, m.event_lon, r.lat, r.lon) END) AS reach_km
FROM events_closest_city m
LEFT JOIN events_geo_full r ON r.message_id = m.message_id AND r.event_type = 'reaction'
    AND r.user_id_unified <> m.user_id::VARCHAR
WHERE m.message_id IS NOT NULL
GROUP BY m.message_id, m.user_id, m.city, m.date
