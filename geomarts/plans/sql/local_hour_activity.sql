-- uses: events_closest_city, known_zones
SELECT *, messages / sum(messages) OVER (PARTITION BY city) AS share
FROM (
    SELECT city, isodow(clock)::INT AS weekday, hour(clock)::INT AS hour, count(*) AS messages,
        count(DISTINCT user_id) AS users
    FROM (
        SELECT *, timezone(known_zone, timezone('UTC', message_ts)) AS clock
        FROM events_closest_city JOIN known_zones ON known_zone = timezone
        WHERE message_ts IS NOT NULL
    )
    GROUP BY ALL
)
