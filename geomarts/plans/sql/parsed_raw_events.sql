-- The raw events with their send time parsed.
SELECT *,
    CASE WHEN regexp_full_match(
        event.message_ts, '\d{4}-\d\d-\d\d[ T]([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d{1,9})?Z?'
    ) THEN try_cast(left(rtrim(event.message_ts, 'Z'), 26) AS TIMESTAMP) END AS message_ts
FROM raw_events
