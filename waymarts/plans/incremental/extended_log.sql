-- The log and its next delivery as one log.
SELECT * FROM geo_events UNION ALL SELECT * FROM geo_events_delta
