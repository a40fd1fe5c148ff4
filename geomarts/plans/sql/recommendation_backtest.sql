-- uses: correspondents
-- over events_before_backtest: nearby_pairs, friend_recommend
SELECT zone_id, count(*) FILTER (chosen) AS recommended,
    count(first_date) FILTER (chosen) AS recommended_converted,
    count(*) FILTER (NOT chosen) AS control,
    count(first_date) FILTER (NOT chosen) AS control_converted,
    recommended_converted / nullif(recommended, 0) AS conversion_rate
FROM (
    SELECT n.*, r.user_left IS NOT NULL AS chosen
    FROM their_nearby_pairs n LEFT JOIN their_friend_recommend r USING (user_left, user_right)
)
LEFT JOIN correspondents ON user_id::VARCHAR = user_left AND other_id::VARCHAR = user_right
WHERE first_date IS NULL OR first_date > (SELECT max(date) - 56 FROM geo_events)
GROUP BY zone_id
