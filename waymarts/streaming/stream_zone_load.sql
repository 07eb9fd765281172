-- uses: on_time_events, nearest_city
SELECT time_bucket(INTERVAL 15 MINUTE, datetime) - to_minutes(15 * back) AS window_start,
    city AS zone_id, count(*) AS event_count, count(*) FILTER (event_type = 'message') AS messages
FROM on_time_events JOIN nearest_city USING (lat, lon), range(4) quarters(back)
GROUP BY ALL
