-- uses: refresh_marts
SELECT table_name, row_count,
    if(table_name IN ('events_closest_city', 'user_last_city', 'user_activity'), 1, 2) AS attempt
FROM refresh_marts
