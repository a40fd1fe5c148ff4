-- uses: acted_events
WITH sent AS (
    SELECT DISTINCT message_from, message_to, message_ts FROM acted_events
    WHERE event_type = 'message' AND message_from <> message_to AND message_ts IS NOT NULL
)
SELECT a.*, min(b.message_ts) AS reply_ts
FROM sent a
LEFT JOIN sent b ON b.message_from = a.message_to AND b.message_to = a.message_from
    AND b.message_ts > a.message_ts AND b.message_ts <= a.message_ts + INTERVAL 1 HOUR
GROUP BY ALL
