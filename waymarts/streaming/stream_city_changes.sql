-- uses: on_time_events, nearest_city
SELECT user_id, lag(city) OVER sightings AS from_city, city AS to_city,
    lag(datetime) OVER sightings AS left_at, datetime AS arrived_at
FROM on_time_events JOIN nearest_city USING (lat, lon)
WHERE event_type = 'message' AND user_id IS NOT NULL
WINDOW sightings AS (PARTITION BY user_id ORDER BY datetime, msg_id NULLS LAST, lat, lon)
QUALIFY from_city <> to_city
