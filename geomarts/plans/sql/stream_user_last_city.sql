-- uses: message_copies, known_zones
SELECT user_id, city AS act_city, date, message_ts, timezone, event_lat AS user_lat,
    event_lon AS user_lon, timezone(known_zone, timezone('UTC', message_ts)) AS local_time
FROM message_copies LEFT JOIN known_zones ON known_zone = timezone
QUALIFY row_number() OVER (
    PARTITION BY user_id
    ORDER BY date DESC, message_ts DESC NULLS LAST, message_id DESC NULLS LAST,
        event_lat DESC, event_lon DESC
) = 1
