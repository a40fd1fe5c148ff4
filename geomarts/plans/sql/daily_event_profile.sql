-- uses: event_calendar
WITH sent AS (
    SELECT *, min(date) OVER (PARTITION BY event.message_id) AS first_seen
    FROM geo_events WHERE event_type = 'message'
)
SELECT date,
    (SELECT count(*) FROM geo_events WHERE date = c.date) AS row_count,
    (SELECT count(*) - count(DISTINCT e) FROM geo_events e WHERE date = c.date) AS repeated_rows,
    (SELECT count(*) FROM sent WHERE date = c.date) AS messages,
    (
        SELECT count(*) FROM sent
        WHERE date = c.date AND (abs(lat) <= 90 AND abs(lon) <= 180) IS NOT TRUE
    ) AS unplaced_messages,
    (SELECT count(*) FROM sent WHERE date = c.date AND event.message_ts < date) AS late_messages,
    (
        SELECT count(DISTINCT event.message_id) FROM sent WHERE date = c.date AND first_seen < date
    ) AS resent_ids
FROM event_calendar c
