-- uses: acted_events, stream_user_last_city
SELECT act_city AS city, year(e.date)::INT AS year, month(e.date)::INT AS month,
    week(e.date)::INT AS week,
    count(*) FILTER (event_type = 'message') AS week_message,
    count(*) FILTER (event_type = 'reaction') AS week_reaction,
    count(*) FILTER (event_type = 'subscription') AS week_subscription,
    count(*) FILTER (event_type = 'registration') AS week_user
FROM (
    SELECT user_id_unified, date, event_type FROM acted_events
    UNION ALL
    SELECT user_id_unified, min(date), 'registration' FROM acted_events
    WHERE user_id_unified IS NOT NULL GROUP BY user_id_unified
) e
LEFT JOIN stream_user_last_city ON user_id::VARCHAR = user_id_unified
GROUP BY ALL
