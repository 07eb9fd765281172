-- uses: user_distances
SELECT user_id,
    row_number() OVER (PARTITION BY user_id ORDER BY distance_km, other_id)::INT AS place,
    other_id AS neighbour_id, distance_km
FROM user_distances
QUALIFY place <= 5
