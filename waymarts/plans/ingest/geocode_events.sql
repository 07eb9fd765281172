-- uses: clean_messages, flatten_events, nearest_city
SELECT event_type, user_id, msg_id, datetime, date, lat, lon, city, distance_km,
    timezone(city_timezone, timezone('UTC', datetime)) AS local_time
FROM (
    SELECT 'message' AS event_type, * FROM clean_messages
    UNION ALL BY NAME
    SELECT * FROM flatten_events WHERE event_type <> 'message'
)
JOIN nearest_city USING (lat, lon)
