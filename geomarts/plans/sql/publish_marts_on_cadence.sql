-- uses: marts_eight_days_back, marts_one_day_back, refresh_marts
SELECT last_day - run_back AS run_day, table_name, row_count, city_count,
    last_day - written_back AS as_of
FROM (
    SELECT *, 8 AS run_back, 8 AS written_back FROM marts_eight_days_back
    UNION ALL SELECT *, 1, 1 FROM marts_one_day_back
    UNION ALL SELECT *, 0, 1 FROM marts_one_day_back WHERE table_name = 'geo_zones'
    UNION ALL SELECT *, 0, 0 FROM refresh_marts WHERE table_name <> 'geo_zones'
), (SELECT max(date) AS last_day FROM geo_events)
WHERE last_day IS NOT NULL
