-- The directory rows that can be chosen.
SELECT * FROM cities
WHERE city IS NOT NULL AND abs(city_lat) <= 90 AND abs(city_lon) <= 180
