-- uses: correspondents
WITH corners AS (
    SELECT a.user_id, count(*) AS closed
    FROM correspondents far
    JOIN correspondents a ON a.other_id = far.user_id
    JOIN correspondents b ON b.other_id = far.other_id AND b.user_id = a.user_id
    WHERE far.user_id < far.other_id
    GROUP BY ALL
)
SELECT user_id, degree, coalesce(closed, 0) AS triangles,
    2 * triangles / nullif(degree * (degree - 1), 0) AS clustering
FROM (SELECT user_id, count(*) AS degree FROM correspondents GROUP BY user_id)
LEFT JOIN corners USING (user_id)
