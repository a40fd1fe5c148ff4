-- uses: acted_events
WITH directed AS (
    SELECT message_from, message_to, min(date) AS first_date, max(date) AS last_date
    FROM acted_events
    WHERE event_type = 'message' AND message_from <> message_to
    GROUP BY ALL
)
SELECT a.*, b.message_from IS NOT NULL AS two_way
FROM directed a
LEFT JOIN directed b ON a.message_from = b.message_to AND a.message_to = b.message_from
