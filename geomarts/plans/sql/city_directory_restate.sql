-- uses: events_closest_city, raw_cities
WITH placed AS (
    SELECT event_lat, event_lon,
        min({km: haversine_km(event_lat, event_lon, lat, lon), name: city}).name AS new_city
    FROM (SELECT DISTINCT event_lat, event_lon FROM events_closest_city)
    JOIN raw_cities ON city IS NOT NULL AND abs(lat) <= 90 AND abs(lon) <= 180
    GROUP BY ALL
)
SELECT city AS old_city, new_city, count(*) AS messages, count(DISTINCT user_id) AS users
FROM events_closest_city LEFT JOIN placed USING (event_lat, event_lon)
GROUP BY ALL
