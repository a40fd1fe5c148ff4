-- uses: ranked_cities
SELECT date, event_type, e.lat, e.lon, a.city, a.km AS distance_km,
    b.city AS second_city, b.km AS second_km
FROM geo_events e
LEFT JOIN ranked_cities a ON a.lat = e.lat AND a.lon = e.lon AND a.place = 1
LEFT JOIN ranked_cities b ON b.lat = e.lat AND b.lon = e.lon AND b.place = 2
