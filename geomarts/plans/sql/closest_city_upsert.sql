-- uses: events_closest_city
-- over events_with_late: events_closest_city
SELECT *, 'unchanged' AS change
FROM (SELECT * FROM their_events_closest_city INTERSECT ALL SELECT * FROM events_closest_city)
UNION ALL
SELECT *, if(message_id IN (SELECT message_id FROM events_closest_city), 'updated', 'inserted')
FROM (SELECT * FROM their_events_closest_city EXCEPT ALL SELECT * FROM events_closest_city)
