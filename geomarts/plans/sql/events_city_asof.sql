-- uses: acted_events, numbered_messages
SELECT e.date, event_type, user_id_unified, city, m.date AS city_date
FROM acted_events e
ASOF LEFT JOIN (
    SELECT user_id::VARCHAR AS actor, date, arg_max(city, seq) AS city
    FROM numbered_messages GROUP BY ALL
) m ON actor = user_id_unified AND e.date >= m.date
