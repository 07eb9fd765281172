-- uses: clean_messages, contact_edges
SELECT met.*, contact.user_left IS NOT NULL AS in_contact
FROM (
    SELECT a.user_id AS user_left, b.user_id AS user_right, count(*) AS encounters,
        min(greatest(a.datetime, b.datetime)) AS first_met,
        max(greatest(a.datetime, b.datetime)) AS last_met
    FROM clean_messages a
    JOIN clean_messages b
        ON b.datetime BETWEEN a.datetime - INTERVAL 10 MINUTE AND a.datetime + INTERVAL 10 MINUTE
    WHERE a.user_id - b.user_id < 0 AND 2 * 6371 * asin(sqrt(least(1,
        pow(sin(radians(b.lat - a.lat) / 2), 2)
        + cos(radians(a.lat)) * cos(radians(b.lat)) * pow(sin(radians(b.lon - a.lon) / 2), 2)
    ))) <= 0.1
    GROUP BY ALL
) met
LEFT JOIN contact_edges contact USING (user_left, user_right)
