-- uses: home_city
WITH visits AS (
    SELECT city, date_trunc('month', date)::DATE AS month_start, user_id, home_city,
        count(DISTINCT date) AS days
    FROM events_closest_city LEFT JOIN home_city USING (user_id)
    GROUP BY ALL
)
SELECT city, month_start, count(*) FILTER (home_city = city) AS residents,
    count(*) FILTER (home_city <> city) AS visitors, count(*) FILTER (home_city IS NULL) AS no_home,
    coalesce(sum(days) FILTER (home_city <> city), 0)::BIGINT AS visitor_days,
    first(home_city ORDER BY fellows DESC, home_city) FILTER (home_city <> city) AS top_origin
FROM (SELECT *, count(*) OVER (PARTITION BY city, month_start, home_city) AS fellows FROM visits)
GROUP BY city, month_start
