-- uses: correspondents, user_last_city
WITH RECURSIVE placed(user_id, city, round_no, votes) USING KEY (user_id) AS (
    SELECT user_id, act_city, 0, NULL::BIGINT FROM user_last_city
    UNION ALL (
        SELECT c.other_id, p.city, p.round_no + 1, count(*)
        FROM placed p JOIN correspondents c USING (user_id)
        WHERE c.friends AND c.other_id NOT IN (SELECT user_id FROM recurring.placed)
        GROUP BY c.other_id, p.city, p.round_no
        QUALIFY row_number() OVER (PARTITION BY c.other_id ORDER BY count(*) DESC, p.city) = 1
    )
)
SELECT * FROM (SELECT DISTINCT user_id FROM correspondents) FULL JOIN placed USING (user_id)
