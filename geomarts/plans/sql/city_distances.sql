-- uses: message_events, ranked_cities
SELECT m.*, place::INT AS rank, city, km AS distance_km
FROM message_events m JOIN ranked_cities USING (lat, lon)
