-- uses: numbered_messages
SELECT user_id, row_number() OVER w AS stay_no, city, lag(city) OVER w AS previous_city,
    min(date) AS first_date, max(date) AS last_date, count(*) AS messages
FROM (
    SELECT *, seq - row_number() OVER (PARTITION BY user_id, city ORDER BY seq) AS island
    FROM numbered_messages
)
GROUP BY user_id, city, island
WINDOW w AS (PARTITION BY user_id ORDER BY min(seq))
