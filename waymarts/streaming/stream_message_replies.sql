-- uses: on_time_events
WITH messages AS (
    SELECT DISTINCT user_id AS sender_id, peer_id AS recipient_id, datetime AS sent_at
    FROM on_time_events
    WHERE user_id <> peer_id
)
SELECT m.*, min(reply.sent_at) AS replied_at
FROM messages m
LEFT JOIN messages reply
    ON reply.sender_id = m.recipient_id AND reply.recipient_id = m.sender_id
    AND reply.sent_at > m.sent_at AND reply.sent_at <= m.sent_at + INTERVAL 1 HOUR
GROUP BY ALL
