-- uses: subscription_edges, shared_channels
WITH sizes AS (
    SELECT user_id, count(channel_id) AS size FROM subscription_edges GROUP BY ALL HAVING size >= 4
)
SELECT s.*, s.shared_channels / (a.size + b.size - s.shared_channels) AS jaccard
FROM shared_channels s JOIN sizes a ON a.user_id = user_left JOIN sizes b ON b.user_id = user_right
WHERE jaccard >= 0.5
