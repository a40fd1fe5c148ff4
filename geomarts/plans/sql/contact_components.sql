-- Only a user with no smaller friend can name a component, so only those start a search.
-- uses: correspondents
WITH RECURSIVE reached(user_id, origin) AS (
    SELECT user_id, user_id FROM correspondents
    GROUP BY user_id HAVING NOT bool_or(friends AND other_id < user_id)
    UNION
    SELECT other_id, origin FROM reached JOIN correspondents USING (user_id) WHERE friends
)
SELECT user_id, min(origin) AS component_id,
    count(*) OVER (PARTITION BY min(origin)) AS component_size
FROM reached
GROUP BY user_id
