-- uses: events_closest_city
SELECT user_id, from_ts, message_ts AS to_ts, from_city, city AS to_city, km AS distance_km,
    km / nullif(date_diff('microsecond', from_ts, message_ts) / 3.6e9, 0) AS speed_kmh
FROM (
    SELECT *, haversine_km(from_lat, from_lon, event_lat, event_lon) AS km
    FROM (
        SELECT *, lag(message_ts) OVER w AS from_ts, lag(city) OVER w AS from_city,
            lag(event_lat) OVER w AS from_lat, lag(event_lon) OVER w AS from_lon
        FROM events_closest_city
        WHERE message_ts IS NOT NULL
        WINDOW w AS (
            PARTITION BY user_id ORDER BY message_ts, message_id NULLS FIRST, event_lat, event_lon
        )
    )
    WHERE from_ts IS NOT NULL
)
WHERE km > 100 AND (from_ts = message_ts OR speed_kmh > 1000)
