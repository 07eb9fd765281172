-- uses: user_distances
SELECT user_id AS user_left, other_id AS user_right, distance_km
FROM user_distances
WHERE user_id < other_id AND distance_km <= 1
