-- uses: raw_send_times
SELECT date, event_type, count(*) AS row_count, count(message_ts) AS timed_rows,
    min(message_ts) AS min_ts, max(message_ts) AS max_ts
FROM raw_send_times
GROUP BY ALL
