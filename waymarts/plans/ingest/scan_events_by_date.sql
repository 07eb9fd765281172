-- uses: event_log
SELECT date, event_type, event.message_from, event.message_to, event.message_id, event.datetime,
    event.subscription_channel, event.subscription_user, lat, lon
FROM event_log
WHERE date = DATE '2022-05-01'
