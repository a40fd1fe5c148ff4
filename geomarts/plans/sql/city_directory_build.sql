-- uses: position_areas
SELECT city, lat AS city_lat, lon AS city_lon, timezone
FROM raw_cities LEFT JOIN position_areas USING (lat, lon)
