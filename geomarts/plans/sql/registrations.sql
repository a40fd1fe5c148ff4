-- uses: events_geo_full
SELECT user_id_unified, min(date) AS date, city
FROM events_geo_full
WHERE user_id_unified IS NOT NULL
GROUP BY user_id_unified, city
