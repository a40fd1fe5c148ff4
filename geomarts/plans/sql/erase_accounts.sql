-- uses: closed_accounts
SELECT date, count(*) AS rows_before, count(*) FILTER (removed) AS rows_removed,
    count(*) FILTER (addressed AND NOT removed) AS rows_blanked,
    count(*) FILTER (NOT removed) AS rows_after
FROM (
    SELECT date, event.message_to::VARCHAR IN (FROM closed_accounts) AS addressed,
        coalesce(
            event.message_from::VARCHAR IN (FROM closed_accounts)
            OR event."user" IN (FROM closed_accounts)
            OR event.reaction_from IN (FROM closed_accounts)
            OR event.subscription_user IN (FROM closed_accounts),
            false
        ) AS removed
    FROM (FROM geo_events UNION ALL FROM unverified_events)
)
GROUP BY date
