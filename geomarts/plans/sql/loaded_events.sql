-- The events once the raw days have replaced theirs.
-- uses: parsed_raw_events
SELECT if(event IS NULL, NULL, struct_update(event, message_ts := message_ts)) AS event,
    event_type, lat, lon, date
FROM parsed_raw_events
UNION ALL BY NAME
SELECT * FROM geo_events WHERE date NOT IN (SELECT date FROM raw_events)
