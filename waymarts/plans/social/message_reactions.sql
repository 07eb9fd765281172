-- uses: event_log, geocode_messages, nearest_city
SELECT user_id, city AS zone_id, count(*) AS messages, count(reactions) AS reacted_messages,
    coalesce(sum(reactions), 0)::BIGINT AS reactions,
    coalesce(sum(len(places) - len(list_filter(places, lambda place: place = city))), 0)::BIGINT
        AS outside_reactions
FROM (
    SELECT *, row_number() OVER (PARTITION BY msg_id ORDER BY datetime NULLS LAST, user_id) AS turn
    FROM geocode_messages
) messages
LEFT JOIN (
    SELECT event.message_id AS msg_id, 1 AS turn, count(*) AS reactions,
        list(city) FILTER (city IS NOT NULL) AS places
    FROM event_log LEFT JOIN nearest_city USING (lat, lon)
    WHERE event_type = 'reaction'
    GROUP BY 1
) answers USING (msg_id, turn)
GROUP BY user_id, city
