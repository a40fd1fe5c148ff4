-- uses: friend_recommend
WITH RECURSIVE walks(origin, user_id, hops) AS (
    SELECT user_left, user_left::BIGINT, 0 FROM friend_recommend
    UNION
    SELECT origin, other_id, hops + 1 FROM walks JOIN correspondents USING (user_id)
    WHERE friends AND hops < 4
)
SELECT user_left, user_right, min(hops) AS hops
FROM friend_recommend LEFT JOIN walks ON origin = user_left AND user_id = user_right::BIGINT
GROUP BY ALL
