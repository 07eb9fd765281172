-- The log that the other statements read.
SELECT * FROM geo_events
