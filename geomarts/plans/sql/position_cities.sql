-- The nearest city of every valid position in the events.
-- uses: usable_cities
SELECT lat, lon, c.*, haversine_km(lat, lon, city_lat, city_lon) AS distance_km
FROM (SELECT DISTINCT lat, lon FROM geo_events)
JOIN usable_cities c ON abs(lat) <= 90 AND abs(lon) <= 180
QUALIFY row_number() OVER (
    PARTITION BY lat, lon ORDER BY distance_km, city, city_lat, city_lon, timezone NULLS FIRST
) = 1
