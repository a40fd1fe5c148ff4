-- uses: city_stays
SELECT user_id, list(city ORDER BY stay_no) AS travel_array, count(*) AS travel_count
FROM city_stays
GROUP BY user_id
