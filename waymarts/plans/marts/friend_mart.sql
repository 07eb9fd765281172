-- uses: nearby_users, shared_channels, contact_edges, current_city
SELECT user_left, user_right, TIMESTAMP '2022-05-24' AS processed_dttm, act_city AS zone_id,
    timezone(city_timezone, timezone('UTC', TIMESTAMP '2022-05-24')) AS local_time
FROM nearby_users
SEMI JOIN shared_channels USING (user_left, user_right)
ANTI JOIN contact_edges USING (user_left, user_right)
JOIN current_city ON user_id = user_left
