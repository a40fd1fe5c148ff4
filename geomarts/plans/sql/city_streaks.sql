-- uses: user_city_days
SELECT user_id, city, min(date) AS first_day, max(date) AS last_day, count(*) AS streak_days
FROM (
    SELECT *, date - row_number() OVER (PARTITION BY user_id, city ORDER BY date)::INT AS island
    FROM user_city_days
)
GROUP BY user_id, city, island
