-- uses: acted_events
WITH sent AS (
    SELECT message_from AS user_id, message_ts,
        message_ts > lag(message_ts) OVER (PARTITION BY message_from ORDER BY message_ts)
            + INTERVAL 30 MINUTES AS after_pause
    FROM acted_events
    WHERE event_type = 'message' AND message_from IS NOT NULL AND message_ts IS NOT NULL
)
SELECT user_id, min(message_ts) AS session_start, max(message_ts) AS session_end,
    count(*) AS messages
FROM (
    SELECT *,
        count(*) FILTER (after_pause) OVER (PARTITION BY user_id ORDER BY message_ts) AS pauses
    FROM sent
)
GROUP BY user_id, pauses
