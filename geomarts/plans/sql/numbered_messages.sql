-- The located messages, numbered in each user's order.
-- uses: events_closest_city
SELECT *, row_number() OVER (
    PARTITION BY user_id
    ORDER BY date, message_ts NULLS FIRST, message_id NULLS FIRST, event_lat, event_lon
) AS seq
FROM events_closest_city
