-- uses: acted_events
SELECT subscription_channel AS channel_id, user_id_unified AS user_id, min(date) AS first_date
FROM acted_events
WHERE event_type = 'subscription' AND channel_id IS NOT NULL AND user_id IS NOT NULL
GROUP BY ALL
