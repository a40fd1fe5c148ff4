-- The limit is tested in whole numbers, so that a day exactly on it is no spike.
-- uses: events_closest_city, event_calendar
WITH daily AS (
    SELECT city, date, count(DISTINCT user_id) AS users
    FROM (
        SELECT city, unnest((SELECT list(date) FROM event_calendar)) AS date
        FROM (SELECT DISTINCT city FROM events_closest_city)
    )
    LEFT JOIN events_closest_city USING (city, date)
    GROUP BY ALL
)
SELECT a.city, a.date, a.users, avg(b.users) AS baseline_mean, stddev_pop(b.users) AS baseline_sd
FROM daily a JOIN daily b ON a.city = b.city AND a.date - b.date BETWEEN 1 AND 28
GROUP BY ALL
HAVING count(*) = 28 AND a.users >= 3 AND sum(a.users - b.users) > 0
    AND sum(a.users - b.users) * sum(a.users - b.users)
        > 9 * (28 * sum(b.users * b.users) - sum(b.users) * sum(b.users))
