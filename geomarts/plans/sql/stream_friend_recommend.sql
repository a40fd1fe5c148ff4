-- uses: stream_user_last_city, channel_subscriptions, correspondents
WITH subscribers AS (
    SELECT u.user_id, act_city, user_lat, user_lon, list(channel_id) AS channels
    FROM stream_user_last_city u JOIN channel_subscriptions s ON s.user_id = u.user_id::VARCHAR
    GROUP BY ALL
)
SELECT a.user_id::VARCHAR AS user_left, b.user_id::VARCHAR AS user_right, act_city AS zone_id
FROM subscribers a JOIN subscribers b USING (act_city)
ANTI JOIN correspondents c ON c.user_id = a.user_id AND c.other_id = b.user_id
WHERE user_left < user_right AND list_has_any(a.channels, b.channels)
    AND haversine_km(a.user_lat, a.user_lon, b.user_lat, b.user_lon) <= 1
