-- uses: events_geo_full, event_calendar
SELECT city, c.date,
    count(DISTINCT user_id_unified) FILTER (c.date = e.date) AS users_1d,
    count(DISTINCT user_id_unified) FILTER (c.date - e.date BETWEEN 0 AND 6) AS users_7d,
    count(DISTINCT user_id_unified) FILTER (c.date - e.date BETWEEN 0 AND 29) AS users_30d
FROM event_calendar c
JOIN (SELECT DISTINCT city, date, user_id_unified FROM events_geo_full) e
    ON user_id_unified IS NOT NULL
GROUP BY ALL
