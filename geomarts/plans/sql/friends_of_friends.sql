-- uses: correspondents
SELECT a.user_id AS user_a, b.user_id AS user_b, count(*) AS common_friends
FROM correspondents a
JOIN correspondents b ON a.other_id = b.other_id AND a.user_id < b.user_id
ANTI JOIN correspondents c ON c.user_id = a.user_id AND c.other_id = b.user_id
WHERE a.friends AND b.friends
GROUP BY ALL
HAVING count(*) >= 2
