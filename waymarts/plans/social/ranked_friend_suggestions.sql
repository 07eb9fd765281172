-- uses: friend_mart, nearby_users, shared_channels, shared_contacts
SELECT user_id,
    row_number() OVER (
        PARTITION BY user_id
        ORDER BY mutual_contacts DESC, shared_channels DESC, distance_km, suggested_id
    )::INT AS place,
    suggested_id, mutual_contacts, shared_channels, distance_km
FROM (
    SELECT unnest([user_left, user_right]) AS user_id,
        unnest([user_right, user_left]) AS suggested_id,
        coalesce(mutual_contacts, 0) AS mutual_contacts, s.shared_channels, distance_km
    FROM friend_mart
    JOIN nearby_users USING (user_left, user_right)
    JOIN shared_channels s USING (user_left, user_right)
    LEFT JOIN shared_contacts USING (user_left, user_right)
)
QUALIFY place <= 10
