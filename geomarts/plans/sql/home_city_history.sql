-- uses: city_streaks, event_calendar
WITH daily AS (
    SELECT user_id, date, city, least(last_day, date) AS cut
    FROM city_streaks JOIN event_calendar ON least(last_day, date) - first_day + 1 >= 10
    QUALIFY row_number() OVER (PARTITION BY user_id, date ORDER BY cut DESC, first_day, city) = 1
), moves AS (
    SELECT *, lag(city) OVER (PARTITION BY user_id ORDER BY date) AS previous_home
    FROM daily
    QUALIFY city IS DISTINCT FROM previous_home
)
SELECT user_id, date AS valid_from,
    lead(date) OVER (PARTITION BY user_id ORDER BY date) AS valid_to,
    city AS home_city, previous_home
FROM moves
