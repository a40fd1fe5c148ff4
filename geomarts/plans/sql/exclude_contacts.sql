-- uses: nearby_pairs, correspondents
SELECT * FROM nearby_pairs
ANTI JOIN correspondents ON user_id::VARCHAR = user_left AND other_id::VARCHAR = user_right
