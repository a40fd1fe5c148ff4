-- uses: channel_subscriptions
WITH sized AS (
    SELECT *, count(*) OVER (PARTITION BY channel_id) AS audience FROM channel_subscriptions
)
SELECT channel_id,
    row_number() OVER (
        PARTITION BY channel_id ORDER BY jaccard DESC, other_channel_id
    )::INT AS rank,
    other_channel_id, common_users, jaccard
FROM (
    SELECT a.channel_id, b.channel_id AS other_channel_id, count(*) AS common_users,
        count(*) / (a.audience + b.audience - count(*)) AS jaccard
    FROM sized a JOIN sized b ON a.user_id = b.user_id AND a.channel_id <> b.channel_id
    GROUP BY a.channel_id, b.channel_id, a.audience, b.audience
)
QUALIFY rank <= 10
