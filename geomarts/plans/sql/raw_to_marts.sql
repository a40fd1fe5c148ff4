-- over cleaned_events: refresh_marts
SELECT * FROM their_refresh_marts
UNION ALL SELECT 'events', count(*), NULL FROM cleaned_events
UNION ALL SELECT 'quarantine', count(*), NULL FROM loaded_verdicts WHERE verdict <> 'ok'
