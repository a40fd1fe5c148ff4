-- uses: registrations
WITH early AS (
    SELECT user_id_unified AS actor, e.date, event_type
    FROM events_geo_full e JOIN registrations r USING (user_id_unified)
    WHERE e.date <= r.date + 30
), subscribed AS (
    SELECT actor, min(date) AS since FROM early WHERE event_type = 'subscription' GROUP BY actor
), reacted AS (
    SELECT actor, min(date) AS since FROM early JOIN subscribed s USING (actor)
    WHERE event_type = 'reaction' AND date >= s.since GROUP BY actor
), wrote AS (
    SELECT actor FROM early JOIN reacted USING (actor)
    WHERE event_type = 'message' AND date >= since
)
SELECT city, count(*) AS registered,
    count(*) FILTER (user_id_unified IN (SELECT actor FROM subscribed)) AS subscribed,
    count(*) FILTER (user_id_unified IN (SELECT actor FROM reacted)) AS reacted,
    count(*) FILTER (user_id_unified IN (SELECT actor FROM wrote)) AS wrote
FROM registrations
GROUP BY city
