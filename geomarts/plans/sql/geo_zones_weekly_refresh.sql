-- uses: zones_before_last_week
-- over events_with_late: geo_zones
SELECT now.*,
    CASE
        WHEN earlier.week IS NULL THEN 'inserted'
        WHEN now IS DISTINCT FROM earlier THEN 'updated'
        ELSE 'unchanged'
    END AS change
FROM their_geo_zones now
LEFT JOIN zones_before_last_week earlier ON now.city IS NOT DISTINCT FROM earlier.city
    AND now.year = earlier.year AND now.month = earlier.month AND now.week = earlier.week
