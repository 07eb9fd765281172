-- uses: flatten_events
SELECT DISTINCT least(user_id, peer_id) AS user_left, greatest(user_id, peer_id) AS user_right
FROM flatten_events
WHERE user_id <> peer_id
