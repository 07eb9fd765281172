-- Every pair of users with a channel in common.
-- uses: subscription_edges
SELECT a.user_id AS user_left, b.user_id AS user_right, count(*) AS shared_channels
FROM subscription_edges a JOIN subscription_edges b USING (channel_id)
WHERE a.user_id < b.user_id
GROUP BY ALL
