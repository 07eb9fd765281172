-- The flat events that happened on their log date or up to two days before.
-- uses: flatten_events
SELECT * FROM flatten_events WHERE date - datetime::DATE BETWEEN 0 AND 2
