-- uses: registrations
SELECT user_id_unified, date, city, event_type FROM events_geo_full
UNION ALL SELECT *, 'registration' FROM registrations
