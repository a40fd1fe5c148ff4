-- uses: numbered_messages
SELECT user_id, city AS act_city, date, message_ts, timezone,
    event_lat AS user_lat, event_lon AS user_lon
FROM numbered_messages
QUALIFY seq = max(seq) OVER (PARTITION BY user_id)
