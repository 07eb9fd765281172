-- uses: current_city, nearby_users, shared_channels, friend_mart
SELECT act_city AS zone_id, count(*) AS users,
    sum((SELECT count(*) FROM nearby_users WHERE user_left = user_id))::BIGINT AS nearby_pairs,
    sum((
        SELECT count(*)
        FROM nearby_users JOIN shared_channels USING (user_left, user_right)
        WHERE user_left = user_id
    ))::BIGINT AS sharing_pairs,
    sum((SELECT count(*) FROM friend_mart WHERE user_left = user_id))::BIGINT AS recommended_pairs,
    count(*) FILTER (
        user_id IN (SELECT unnest([user_left, user_right]) FROM friend_mart)
    ) AS users_served
FROM current_city
GROUP BY act_city
