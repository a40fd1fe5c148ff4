-- uses: events_closest_city
SELECT * FROM events_closest_city
