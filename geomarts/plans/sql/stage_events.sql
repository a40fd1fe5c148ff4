-- uses: raw_send_times
SELECT date, event_type, count(*) AS row_count, count(message_ts) AS timed_rows,
    count(client) AS client_rows, min(message_ts) AS min_ts, max(message_ts) AS max_ts
FROM (
    SELECT * FROM raw_send_times
    UNION ALL
    SELECT date, event_type, NULL, event.message_ts FROM geo_events
    WHERE date NOT IN (SELECT date FROM raw_events)
)
GROUP BY ALL
