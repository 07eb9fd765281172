-- uses: event_log
WITH dormant AS (
    SELECT user_id
    FROM (SELECT unnest([event.message_from, event.subscription_user]) AS user_id, date FROM event_log)
    WHERE user_id IS NOT NULL
    GROUP BY user_id
    HAVING max(date) < DATE '2022-04-24'
)
SELECT date, event_type, event.message_from,
    CASE WHEN event.message_to NOT IN (FROM dormant) THEN event.message_to END AS message_to,
    event.message_id, event.datetime, event.subscription_channel, event.subscription_user, lat, lon
FROM event_log
WHERE (event.message_from IN (FROM dormant) OR event.subscription_user IN (FROM dormant)) IS NOT TRUE
