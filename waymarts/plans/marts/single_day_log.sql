-- One date folder of the log.
SELECT * FROM geo_events WHERE date = DATE '2022-05-01'
