-- uses: on_time_events, nearest_city
WITH messages AS (
    SELECT *, datetime - lag(datetime) OVER (PARTITION BY user_id ORDER BY datetime) AS pause
    FROM (
        SELECT DISTINCT user_id, msg_id, datetime, lat, lon, city
        FROM on_time_events JOIN nearest_city USING (lat, lon)
        WHERE event_type = 'message' AND user_id IS NOT NULL
    )
)
SELECT user_id, min(datetime) AS session_start, max(datetime) AS session_end, count(*) AS messages,
    first(city ORDER BY datetime, msg_id NULLS LAST, lat, lon) AS start_city
FROM (
    SELECT *, count(*) FILTER (pause > INTERVAL 30 MINUTE) OVER so_far AS session_no
    FROM messages
    WINDOW so_far AS (PARTITION BY user_id ORDER BY datetime)
)
GROUP BY user_id, session_no
