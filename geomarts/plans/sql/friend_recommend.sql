-- uses: friend_recommend_per_channel, known_zones
SELECT DISTINCT user_left, user_right, zone_id,
    timezone(known_zone, TIMESTAMPTZ '2022-06-22 03:00:00+00') AS local_time,
    TIMESTAMP '2022-06-22 03:00:00' AS processed_dttm
FROM friend_recommend_per_channel
JOIN user_last_city ON user_id::VARCHAR = user_left
LEFT JOIN known_zones ON known_zone = timezone
