-- uses: friend_recommend_per_channel
WITH pairs AS (
    SELECT user_left::BIGINT AS a, user_right::BIGINT AS b, count(*) AS shared_channels,
        floor(distance_km * 1000 + 0.5)::INT AS distance_m
    FROM friend_recommend_per_channel JOIN nearby_pairs USING (user_left, user_right)
    GROUP BY ALL
)
SELECT user_id,
    row_number() OVER (
        PARTITION BY user_id ORDER BY shared_channels DESC, distance_m, candidate_id
    )::INT AS rank,
    candidate_id, shared_channels, distance_m
FROM (SELECT *, unnest([a, b]) AS user_id, unnest([b, a]) AS candidate_id FROM pairs)
QUALIFY rank <= 10
