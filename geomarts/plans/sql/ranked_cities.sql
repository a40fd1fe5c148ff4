-- The three nearest names of every valid position in the events.
-- uses: usable_cities
SELECT lat, lon, city, min(haversine_km(lat, lon, city_lat, city_lon)) AS km,
    row_number() OVER (PARTITION BY lat, lon ORDER BY km, city) AS place
FROM (SELECT DISTINCT lat, lon FROM geo_events)
JOIN usable_cities ON abs(lat) <= 90 AND abs(lon) <= 180
GROUP BY lat, lon, city
QUALIFY place <= 3
