-- uses: with_registrations
SELECT city, year(date)::INT AS year, month(date)::INT AS month,
    count(*) FILTER (event_type = 'message') AS month_message,
    count(*) FILTER (event_type = 'reaction') AS month_reaction,
    count(*) FILTER (event_type = 'subscription') AS month_subscription,
    count(*) FILTER (event_type = 'registration') AS month_user
FROM with_registrations
GROUP BY ALL
