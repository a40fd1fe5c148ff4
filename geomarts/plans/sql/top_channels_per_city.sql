-- uses: channel_subscriptions, user_last_city
SELECT act_city AS city,
    row_number() OVER (PARTITION BY act_city ORDER BY count(*) DESC, channel_id)::INT AS rank,
    channel_id, count(*) AS subscribers, count(*) / audience AS local_share
FROM (SELECT *, count(*) OVER (PARTITION BY channel_id) AS audience FROM channel_subscriptions) s
JOIN user_last_city u ON u.user_id::VARCHAR = s.user_id
GROUP BY act_city, channel_id, audience
QUALIFY rank <= 10
