-- uses: user_last_city
WITH RECURSIVE near AS (
    SELECT a.user_id, b.user_id AS other_id
    FROM user_last_city a
    JOIN user_last_city b ON haversine_km(a.user_lat, a.user_lon, b.user_lat, b.user_lon) <= 1
), counted AS (
    SELECT user_id, count(*) - 1 AS near_users FROM near GROUP BY user_id
), reached(user_id, origin) AS (
    SELECT user_id, user_id FROM counted WHERE near_users >= 4
    UNION
    SELECT other_id, origin FROM reached JOIN counted USING (user_id) JOIN near USING (user_id)
    WHERE near_users >= 4
)
SELECT user_id, near_users,
    CASE WHEN near_users >= 4 THEN 'core' WHEN count(origin) > 0 THEN 'border' ELSE 'noise' END
        AS role,
    min(origin) AS hotspot_id
FROM counted LEFT JOIN reached USING (user_id)
GROUP BY user_id, near_users
