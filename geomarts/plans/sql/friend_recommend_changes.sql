-- uses: friend_recommend
-- over events_before_last_week: friend_recommend
SELECT user_left, user_right, zone_id, 'added' AS change
FROM friend_recommend ANTI JOIN their_friend_recommend USING (user_left, user_right)
UNION ALL
SELECT user_left, user_right, zone_id, if(user_id IS NULL, 'apart', 'wrote')
FROM their_friend_recommend
ANTI JOIN friend_recommend USING (user_left, user_right)
LEFT JOIN correspondents ON user_id::VARCHAR = user_left AND other_id::VARCHAR = user_right
