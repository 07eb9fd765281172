-- uses: geocode_messages
SELECT user_id, datetime, msg_id, lat, lon, date, city, count(*) AS messages
FROM geocode_messages
GROUP BY ALL
