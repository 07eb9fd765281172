-- uses: flatten_events
SELECT DISTINCT channel_id, user_id
FROM flatten_events
WHERE event_type = 'subscription' AND user_id IS NOT NULL
