-- Every copy of every message with a sender and a valid position.
-- uses: event_log
SELECT event.message_from AS user_id, event.message_id AS msg_id, event.datetime AS datetime,
    date, lat, lon
FROM event_log
WHERE event_type = 'message' AND event.message_from IS NOT NULL
    AND lat BETWEEN -90 AND 90 AND lon BETWEEN -180 AND 180
