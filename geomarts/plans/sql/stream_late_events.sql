SELECT date, count(DISTINCT (event, event_type, lat, lon)) FILTER (in_time) AS accepted,
    count(*) FILTER (in_time) - accepted AS repeats, count(*) FILTER (NOT in_time) AS too_late
FROM (SELECT *, received_at::DATE - date <= 7 AS in_time FROM late_events)
GROUP BY date
