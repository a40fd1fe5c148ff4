-- uses: acted_events, user_last_city
SELECT e.*, u.user_id, u.act_city AS city
FROM acted_events e LEFT JOIN user_last_city u ON u.user_id::VARCHAR = e.user_id_unified
