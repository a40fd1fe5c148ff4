-- uses: numbered_messages
WITH steps AS (
    SELECT *, lag(event_lat, 1, event_lat) OVER w AS lat_before,
        lag(event_lon, 1, event_lon) OVER w AS lon_before,
        count(*) OVER (PARTITION BY user_id) / count(*) OVER (PARTITION BY user_id, city) AS rarity,
        6371 * cos(radians(event_lat)) * cos(radians(event_lon)) AS x,
        6371 * cos(radians(event_lat)) * sin(radians(event_lon)) AS y,
        6371 * sin(radians(event_lat)) AS z
    FROM numbered_messages
    WINDOW w AS (PARTITION BY user_id ORDER BY seq)
), totals AS (
    SELECT user_id, count(*) AS messages, count(DISTINCT date) AS active_days,
        count(DISTINCT city) AS city_count,
        sum(haversine_km(lat_before, lon_before, event_lat, event_lon)) AS total_km,
        max(haversine_km(lat_before, lon_before, event_lat, event_lon)) AS longest_hop_km,
        sqrt(var_pop(x) + var_pop(y) + var_pop(z)) AS gyration_km, avg(ln(rarity)) AS city_entropy
    FROM steps GROUP BY user_id
)
SELECT * REPLACE (if(gyration_km < 0.001, 0, gyration_km) AS gyration_km) FROM totals
