-- uses: shared_channels, contact_edges, current_city
SELECT user_left, user_right, TIMESTAMP '2022-05-24' AS processed_dttm, a.act_city AS zone_id,
    timezone(a.city_timezone, timezone('UTC', TIMESTAMP '2022-05-24')) AS local_time
FROM shared_channels
ANTI JOIN contact_edges USING (user_left, user_right)
JOIN current_city a ON a.user_id = user_left
JOIN current_city b ON b.user_id = user_right
WHERE 111 * sqrt(pow(a.lat - b.lat, 2) + pow(a.lon - b.lon, 2)) <= 1
