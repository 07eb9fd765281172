-- uses: flatten_events, whereabouts
SELECT sender.city AS from_zone, recipient.city AS to_zone,
    count(*) AS messages, count(DISTINCT m.user_id) AS senders
FROM (
    SELECT DISTINCT user_id, peer_id, datetime
    FROM flatten_events
    WHERE user_id <> peer_id AND datetime IS NOT NULL
) m
ASOF JOIN whereabouts sender ON sender.user_id = m.user_id AND m.datetime >= sender.datetime
ASOF JOIN whereabouts recipient
    ON recipient.user_id = m.peer_id AND m.datetime >= recipient.datetime
GROUP BY ALL
