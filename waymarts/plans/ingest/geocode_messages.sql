-- uses: clean_messages, nearest_city
SELECT user_id, lat, lon, msg_id, date, 'message' AS event_type, city, city_timezone, datetime
FROM clean_messages JOIN nearest_city USING (lat, lon)
