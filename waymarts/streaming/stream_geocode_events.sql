-- uses: flatten_events, nearest_city
SELECT event_type, user_id, datetime, date, lat, lon, city,
    timezone(city_timezone, timezone('UTC', datetime)) AS local_time
FROM flatten_events JOIN nearest_city USING (lat, lon)
