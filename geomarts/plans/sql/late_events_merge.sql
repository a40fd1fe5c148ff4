SELECT date, count(*) FILTER (NOT added) AS rows_before, count(*) FILTER (added) AS rows_added,
    count(*) AS rows_after
FROM (
    SELECT date, false AS added FROM geo_events
    UNION ALL
    SELECT date, true
    FROM (SELECT * EXCLUDE (received_at) FROM late_events EXCEPT SELECT * FROM geo_events)
)
GROUP BY date
