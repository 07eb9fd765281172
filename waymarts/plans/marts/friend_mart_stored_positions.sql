-- uses: shared_channels, contact_edges, nearest_city
WITH placed AS (SELECT * FROM user_positions JOIN nearest_city USING (lat, lon))
SELECT user_left, user_right, TIMESTAMP '2022-05-24' AS processed_dttm, a.city AS zone_id,
    timezone(a.city_timezone, timezone('UTC', TIMESTAMP '2022-05-24')) AS local_time
FROM shared_channels
ANTI JOIN contact_edges USING (user_left, user_right)
JOIN placed a ON a.user_id = user_left
JOIN placed b ON b.user_id = user_right
WHERE 111 * sqrt(pow(a.lat - b.lat, 2) + pow(a.lon - b.lon, 2)) <= 1
