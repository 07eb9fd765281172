-- uses: subscription_edges
WITH members AS (SELECT *, count(*) OVER (PARTITION BY channel_id) AS size FROM subscription_edges)
SELECT a.channel_id AS channel_left, b.channel_id AS channel_right, count(*) AS shared_users,
    count(*) / (a.size + b.size - count(*)) AS jaccard
FROM members a JOIN members b USING (user_id)
WHERE a.channel_id < b.channel_id
GROUP BY a.channel_id, b.channel_id, a.size, b.size
