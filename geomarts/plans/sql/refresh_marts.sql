-- uses: user_activity, geo_zones, friend_recommend
SELECT 'events_closest_city' AS table_name, count(*) AS row_count,
    count(DISTINCT city) AS city_count
FROM events_closest_city
UNION ALL SELECT 'user_last_city', count(*), count(DISTINCT act_city) FROM user_last_city
UNION ALL SELECT 'user_activity', count(*), count(DISTINCT act_city) FROM user_activity
UNION ALL SELECT 'events_geo_full', count(*), count(DISTINCT city) FROM events_geo_full
UNION ALL SELECT 'geo_zones', count(*), count(DISTINCT city) FROM geo_zones
UNION ALL SELECT 'friend_recommend', count(*), count(DISTINCT zone_id) FROM friend_recommend
