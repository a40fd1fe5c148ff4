-- over events_one_day_back: refresh_marts
SELECT * FROM their_refresh_marts
