-- uses: parsed_raw_events
SELECT date, event_type, event.client AS client, message_ts FROM parsed_raw_events
