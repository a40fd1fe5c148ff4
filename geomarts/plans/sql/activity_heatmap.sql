-- uses: acted_events
SELECT cells_per_degree, floor(lat * cells_per_degree)::INT AS cell_y,
    floor(lon * cells_per_degree)::INT AS cell_x, count(*) AS event_count,
    count(DISTINCT user_id_unified) AS users
FROM (
    SELECT *, unnest([1, 8, 64]) AS cells_per_degree FROM acted_events
    WHERE abs(lat) <= 90 AND abs(lon) <= 180
)
GROUP BY ALL
