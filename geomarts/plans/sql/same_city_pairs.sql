-- uses: friends_of_friends, user_last_city
SELECT least(user_a::VARCHAR, user_b::VARCHAR) AS user_left,
    greatest(user_a::VARCHAR, user_b::VARCHAR) AS user_right, common_friends, a.act_city AS zone_id,
    haversine_km(a.user_lat, a.user_lon, b.user_lat, b.user_lon) AS distance_km
FROM friends_of_friends
JOIN user_last_city a ON a.user_id = user_a
JOIN user_last_city b ON b.user_id = user_b AND b.act_city = a.act_city
