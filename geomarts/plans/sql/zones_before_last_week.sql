-- The zone mart as it stood one week before the last day.
-- over events_before_last_week: geo_zones
SELECT * FROM their_geo_zones
