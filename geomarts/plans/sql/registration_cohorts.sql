-- uses: registrations
WITH members AS (
    SELECT user_id_unified, city, date_trunc('week', date)::DATE AS cohort_week FROM registrations
), member_weeks AS (
    SELECT *, unnest(range(((SELECT max(date) FROM geo_events) - cohort_week) // 7 + 1)) AS number
    FROM members
), active AS (
    SELECT DISTINCT user_id_unified AS actor, date_trunc('week', date)::DATE AS monday
    FROM events_geo_full
)
SELECT city, cohort_week, number::INT AS week_no, count(*) AS cohort_size,
    count(actor) AS active_users, count(actor) / count(*) AS retention
FROM member_weeks
LEFT JOIN active ON actor = user_id_unified AND monday = cohort_week + 7 * number::INT
GROUP BY ALL
