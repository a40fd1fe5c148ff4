-- uses: channel_subscriptions
SELECT channel_id, user_id FROM channel_subscriptions ORDER BY channel_id, user_id LIMIT 2000000
