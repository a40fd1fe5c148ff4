-- uses: user_last_city, home_city, travel_history, known_zones
SELECT user_id, act_city, h.home_city, message_ts, timezone, date AS last_event_date, home_last_day,
    travel_array, travel_count, timezone(known_zone, timezone('UTC', message_ts)) AS local_time
FROM user_last_city
JOIN travel_history USING (user_id)
LEFT JOIN home_city h USING (user_id)
LEFT JOIN known_zones ON known_zone = timezone
