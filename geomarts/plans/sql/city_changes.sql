-- uses: numbered_messages
SELECT * EXCLUDE (seq), lag(city) OVER (PARTITION BY user_id ORDER BY seq) AS previous_city
FROM numbered_messages
QUALIFY city IS DISTINCT FROM previous_city
