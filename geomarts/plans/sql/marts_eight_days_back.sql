-- over events_eight_days_back: refresh_marts
SELECT * FROM their_refresh_marts
