-- uses: geocode_messages, current_city
SELECT user_id, act_city, travel_array[1] AS home_city, travel_count, travel_array, local_time
FROM (
    SELECT user_id, count(*) AS travel_count,
        list(city ORDER BY datetime NULLS LAST, msg_id NULLS LAST, lat, lon) AS travel_array
    FROM geocode_messages
    GROUP BY user_id
)
JOIN current_city USING (user_id)
