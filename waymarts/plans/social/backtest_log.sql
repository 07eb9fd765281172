-- The part of the log that the backtest may see.
SELECT * FROM geo_events WHERE date < DATE '2022-04-25'
