-- uses: subscription_edges, current_city
SELECT act_city AS zone_id,
    row_number() OVER (PARTITION BY act_city ORDER BY count(*) DESC, channel_id)::INT AS place,
    channel_id, count(*) AS subscribers,
    count(*) / sum(count(*)) OVER (PARTITION BY channel_id) AS local_share
FROM subscription_edges JOIN current_city USING (user_id)
WHERE channel_id IS NOT NULL
GROUP BY act_city, channel_id
QUALIFY place <= 10
