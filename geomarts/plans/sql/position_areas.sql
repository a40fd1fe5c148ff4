-- The area that holds each position of an event or a raw city, by the winding number.
-- uses: raw_cities
WITH edges AS (
    SELECT area_id, timezone, unnest(ring[:-2]) AS a, unnest(ring[2:]) AS b FROM zone_borders
), level_with_point AS (
    SELECT *, sign((b.lon - a.lon) * (lat - a.lat) - (b.lat - a.lat) * (lon - a.lon)) AS side
    FROM (SELECT lat, lon FROM geo_events UNION SELECT lat, lon FROM raw_cities)
    JOIN edges ON lat BETWEEN least(a.lat, b.lat) AND greatest(a.lat, b.lat)
    WHERE abs(lon) <= 180
), holders AS (
    SELECT lat, lon, area_id, timezone
    FROM level_with_point
    GROUP BY ALL
    HAVING bool_or(side = 0 AND lon BETWEEN least(a.lon, b.lon) AND greatest(a.lon, b.lon))
        OR count(*) FILTER (lat < b.lat AND side > 0) <> count(*) FILTER (lat < a.lat AND side < 0)
)
SELECT * FROM holders QUALIFY area_id = min(area_id) OVER (PARTITION BY lat, lon)
