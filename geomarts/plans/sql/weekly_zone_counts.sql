-- uses: with_registrations
SELECT city, year(date)::INT AS year, month(date)::INT AS month, week(date)::INT AS week,
    count(*) FILTER (event_type = 'message') AS week_message,
    count(*) FILTER (event_type = 'reaction') AS week_reaction,
    count(*) FILTER (event_type = 'subscription') AS week_subscription,
    count(*) FILTER (event_type = 'registration') AS week_user
FROM with_registrations
GROUP BY ALL
