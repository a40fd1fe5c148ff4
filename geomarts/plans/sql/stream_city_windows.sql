-- uses: message_copies
SELECT city, time_bucket(INTERVAL 6 HOURS, message_ts) - to_hours(hours_back) AS window_start,
    count(*) AS messages, count(DISTINCT user_id) AS senders
FROM (SELECT *, unnest([0, 6, 12, 18]) AS hours_back FROM message_copies)
WHERE message_ts IS NOT NULL
GROUP BY ALL
