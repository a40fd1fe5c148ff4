-- over loaded_events: event_verdicts
SELECT * FROM their_event_verdicts
