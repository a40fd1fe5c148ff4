-- uses: message_copies
SELECT user_id, city AS home_city, max(date) AS home_last_day, count(*) AS streak_days
FROM (
    SELECT *, date - row_number() OVER (PARTITION BY user_id, city ORDER BY date)::INT AS island
    FROM (SELECT DISTINCT user_id, city, date FROM message_copies)
)
GROUP BY user_id, city, island
HAVING streak_days >= 10
QUALIFY row_number() OVER (
    PARTITION BY user_id ORDER BY home_last_day DESC, streak_days DESC, city
) = 1
