-- uses: home_city
SELECT user_id, s.city AS home_city, s.last_day AS home_last_day, s.streak_days,
    h.home_city AS home_city_10
FROM home_city h
LEFT JOIN (SELECT * FROM city_streaks WHERE streak_days >= 27) s USING (user_id)
QUALIFY row_number() OVER (
    PARTITION BY user_id ORDER BY s.last_day DESC, s.streak_days DESC, s.city
) = 1
