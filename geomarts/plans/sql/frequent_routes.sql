-- uses: user_activity
WITH starts AS (
    SELECT user_id, travel_array, unnest(range(1, travel_count)) AS first FROM user_activity
), routes AS (
    SELECT user_id, travel_array[first:first + length - 1] AS route, length
    FROM (SELECT *, unnest([2, 3, 4]) AS length FROM starts)
)
SELECT route[1] AS city_1, route[2] AS city_2, route[3] AS city_3, route[4] AS city_4,
    count(DISTINCT user_id) AS users, count(*) AS occurrences
FROM routes
WHERE len(route) = length
GROUP BY route
HAVING users >= 2 AND users * 1000 >= (SELECT count(*) FROM user_activity)
