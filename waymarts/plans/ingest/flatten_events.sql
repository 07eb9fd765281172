-- uses: event_log
SELECT
    event_type,
    CASE event_type
        WHEN 'message' THEN event.message_from
        WHEN 'subscription' THEN event.subscription_user
    END AS user_id,
    CASE WHEN event_type = 'message' THEN event.message_to END AS peer_id,
    CASE WHEN event_type = 'message' THEN event.message_id END AS msg_id,
    CASE WHEN event_type = 'subscription' THEN event.subscription_channel END AS channel_id,
    event.datetime AS datetime,
    date,
    CASE WHEN abs(e.lat) <= 90 AND abs(e.lon) <= 180 THEN e.lat END AS lat,
    CASE WHEN abs(e.lat) <= 90 AND abs(e.lon) <= 180 THEN e.lon END AS lon
FROM event_log e
WHERE event_type IN ('message', 'reaction', 'subscription', 'registration')
