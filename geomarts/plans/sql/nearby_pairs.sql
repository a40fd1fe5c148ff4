-- uses: user_last_city
SELECT a.user_id::VARCHAR AS user_left, b.user_id::VARCHAR AS user_right, act_city AS zone_id,
    haversine_km(a.user_lat, a.user_lon, b.user_lat, b.user_lon) AS distance_km
FROM user_last_city a JOIN user_last_city b USING (act_city)
WHERE user_left < user_right AND distance_km <= 1
