-- The time zones that can be converted to.
SELECT name AS known_zone FROM pg_timezone_names()
