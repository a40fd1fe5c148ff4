-- uses: message_contacts, user_last_city
SELECT a.act_city AS from_city, b.act_city AS to_city, count(*) AS contacts,
    count(*) FILTER (two_way) AS two_way_contacts, count(DISTINCT message_from) AS senders,
    count(*) / sum(count(*)) OVER (PARTITION BY a.act_city) AS share
FROM message_contacts
LEFT JOIN user_last_city a ON a.user_id = message_from
LEFT JOIN user_last_city b ON b.user_id = message_to
GROUP BY a.act_city, b.act_city
