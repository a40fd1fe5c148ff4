-- uses: events_closest_city
SELECT user_a, user_b, count(*) AS encounters, count(DISTINCT ts::DATE) AS days,
    min(ts) AS first_ts, max(ts) AS last_ts
FROM (
    SELECT a.user_id AS user_a, b.user_id AS user_b, least(a.message_ts, b.message_ts) AS ts,
        haversine_km(a.event_lat, a.event_lon, b.event_lat, b.event_lon) AS km
    FROM (SELECT *, message_ts::DATE + unnest([-1, 0, 1]) AS near_day FROM events_closest_city) a
    JOIN events_closest_city b ON b.message_ts::DATE = near_day AND a.user_id < b.user_id
    WHERE abs(date_diff('microsecond', a.message_ts, b.message_ts)) <= 3600000000
)
WHERE km <= 1
GROUP BY ALL
