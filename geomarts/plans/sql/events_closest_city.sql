-- uses: message_copies
SELECT * FROM message_copies
QUALIFY message_id IS NULL OR row_number() OVER (
    PARTITION BY message_id
    ORDER BY distance_km, date, message_ts NULLS FIRST, event_lat, event_lon, user_id
) = 1
