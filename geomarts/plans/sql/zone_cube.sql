-- uses: events_geo_full
SELECT grouping(city, month_start, event_type)::INT AS totalled, city, month_start, event_type,
    count(*) AS event_count, count(DISTINCT user_id_unified) AS users
FROM (SELECT *, date_trunc('month', date)::DATE AS month_start FROM events_geo_full)
GROUP BY CUBE (city, month_start, event_type)
HAVING count(*) > 0
