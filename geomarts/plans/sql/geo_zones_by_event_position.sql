-- uses: acted_events, position_cities
WITH placed AS (SELECT * FROM acted_events LEFT JOIN position_cities USING (lat, lon))
SELECT *,
    sum(week_message) OVER m::BIGINT AS month_message,
    sum(week_reaction) OVER m::BIGINT AS month_reaction,
    sum(week_subscription) OVER m::BIGINT AS month_subscription,
    sum(week_user) OVER m::BIGINT AS month_user
FROM (
    SELECT city, year(date)::INT AS year, month(date)::INT AS month, week(date)::INT AS week,
        count(*) FILTER (event_type = 'message') AS week_message,
        count(*) FILTER (event_type = 'reaction') AS week_reaction,
        count(*) FILTER (event_type = 'subscription') AS week_subscription,
        count(*) FILTER (event_type = 'registration') AS week_user
    FROM (
        SELECT city, date, event_type FROM placed
        UNION ALL
        SELECT city, date, 'registration' FROM placed
        WHERE user_id_unified IS NOT NULL
        QUALIFY row_number() OVER (PARTITION BY user_id_unified ORDER BY date, city NULLS LAST) = 1
    )
    GROUP BY ALL
)
WINDOW m AS (PARTITION BY city, year, month)
