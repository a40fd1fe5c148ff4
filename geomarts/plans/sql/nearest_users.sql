-- uses: user_last_city
SELECT user_id,
    row_number() OVER (PARTITION BY user_id ORDER BY distance_m, neighbour_id)::INT AS rank,
    neighbour_id, distance_m
FROM (
    SELECT a.user_id, b.user_id AS neighbour_id,
        floor(haversine_km(a.user_lat, a.user_lon, b.user_lat, b.user_lon) * 1000 + 0.5)::BIGINT
            AS distance_m
    FROM user_last_city a JOIN user_last_city b ON a.user_id <> b.user_id
)
QUALIFY rank <= 5
