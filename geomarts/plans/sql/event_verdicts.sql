-- Every event with its verdict.
SELECT *,
    CASE
        WHEN event IS NULL THEN 'no_payload'
        WHEN coalesce(event_type, '') NOT IN ('message', 'reaction', 'subscription')
            THEN 'unknown_type'
        WHEN event."user" IS NULL AND event.message_from IS NULL
            AND event.reaction_from IS NULL AND event.subscription_user IS NULL THEN 'no_actor'
        WHEN event_type = 'message' AND event.message_from IS NULL THEN 'no_sender'
        WHEN event_type = 'subscription' AND event.subscription_channel IS NULL THEN 'no_channel'
        WHEN (lat IS NULL) <> (lon IS NULL) OR isnan(lat) OR isnan(lon)
            OR abs(lat) > 90 OR abs(lon) > 180 THEN 'bad_position'
        ELSE 'ok'
    END AS verdict
FROM geo_events
