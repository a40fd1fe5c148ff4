-- The events, flat and with their actor.
SELECT event_type, date, lat, lon, event.*,
    coalesce(
        event."user", event.message_from::VARCHAR, event.reaction_from, event.subscription_user
    ) AS user_id_unified
FROM geo_events
