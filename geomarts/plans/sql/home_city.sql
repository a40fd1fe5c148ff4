-- Each user's home under the 10-day rule.
-- uses: city_streaks
SELECT user_id, city AS home_city, last_day AS home_last_day, streak_days
FROM city_streaks
WHERE streak_days >= 10
QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY last_day DESC, streak_days DESC, city) = 1
