-- uses: weekly_zone_counts, monthly_zone_counts
SELECT w.*, m.* EXCLUDE (city, year, month)
FROM weekly_zone_counts w
JOIN monthly_zone_counts m
    ON w.city IS NOT DISTINCT FROM m.city AND w.year = m.year AND w.month = m.month
