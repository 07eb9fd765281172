-- uses: geocode_messages of extended_log
SELECT user_id, msg_id, datetime, date, lat, lon, city FROM geocode_messages_of_extended_log
