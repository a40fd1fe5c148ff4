-- uses: user_last_city
-- over events_with_late: user_last_city
SELECT now.*, earlier.act_city AS previous_city
FROM their_user_last_city now LEFT JOIN user_last_city earlier USING (user_id)
