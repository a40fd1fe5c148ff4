-- The users who are linked by a message in either direction, from both ends.
-- uses: message_contacts
SELECT user_id, other_id, min(first_date) AS first_date, bool_or(two_way) AS friends
FROM (
    SELECT message_from AS user_id, message_to AS other_id, first_date, two_way
    FROM message_contacts
    UNION ALL SELECT message_to, message_from, first_date, two_way FROM message_contacts
)
GROUP BY ALL
