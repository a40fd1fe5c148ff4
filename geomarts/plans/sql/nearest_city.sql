-- uses: message_events, position_cities
SELECT * FROM message_events LEFT JOIN position_cities USING (lat, lon)
