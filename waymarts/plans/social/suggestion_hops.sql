-- uses: flatten_events, friend_mart
WITH RECURSIVE
links AS (
    SELECT user_id, peer_id FROM flatten_events WHERE user_id <> peer_id
    INTERSECT
    SELECT peer_id, user_id FROM flatten_events
),
walks(user_left, user_right, hops) AS (
    SELECT user_id, peer_id, 1 FROM links
    UNION
    SELECT user_left, peer_id, hops + 1 FROM walks JOIN links ON user_id = user_right WHERE hops < 4
)
SELECT user_left, user_right, min(hops) AS hops
FROM friend_mart LEFT JOIN walks USING (user_left, user_right)
GROUP BY ALL
