-- uses: co_subscriber_pairs, correspondents
SELECT user_left, user_right, channel_id, zone_id
FROM co_subscriber_pairs
ANTI JOIN correspondents ON user_id::VARCHAR = user_left AND other_id::VARCHAR = user_right
