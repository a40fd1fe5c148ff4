-- uses: city_stays, home_city
SELECT user_id, row_number() OVER (PARTITION BY user_id ORDER BY stays_at_home) AS trip_no,
    home_city, list(city ORDER BY stay_no) AS route, min(first_date) AS first_date,
    max(last_date) AS last_date, sum(messages)::BIGINT AS messages,
    last(next_date ORDER BY stay_no) AS return_date
FROM (
    SELECT *, count(*) FILTER (city = home_city) OVER w AS stays_at_home,
        lead(first_date) OVER w AS next_date
    FROM city_stays JOIN home_city USING (user_id)
    WINDOW w AS (PARTITION BY user_id ORDER BY stay_no)
)
WHERE city <> home_city
GROUP BY user_id, home_city, stays_at_home
