-- The next delivery by itself.
SELECT * FROM geo_events_delta
