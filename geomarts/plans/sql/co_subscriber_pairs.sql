-- uses: nearby_pairs, channel_subscriptions
SELECT user_left, user_right, a.channel_id, zone_id, distance_km
FROM nearby_pairs
JOIN channel_subscriptions a ON a.user_id = user_left
JOIN channel_subscriptions b ON b.user_id = user_right AND b.channel_id = a.channel_id
