-- uses: events_closest_city
SELECT DISTINCT user_id, city, date FROM events_closest_city
