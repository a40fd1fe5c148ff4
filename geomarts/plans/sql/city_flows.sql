-- uses: city_stays
WITH flows AS (
    SELECT date_trunc('month', first_date)::DATE AS month_start, previous_city AS from_city,
        city AS to_city, count(*) AS moves, count(DISTINCT user_id) AS travellers
    FROM city_stays WHERE previous_city IS NOT NULL GROUP BY ALL
)
SELECT a.*, a.moves - coalesce(b.moves, 0) AS net_moves
FROM flows a
LEFT JOIN flows b
    ON a.month_start = b.month_start AND a.from_city = b.to_city AND a.to_city = b.from_city
