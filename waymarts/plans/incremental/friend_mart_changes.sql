-- uses: friend_mart, friend_mart of extended_log, contact_edges of extended_log
SELECT user_left, user_right,
    CASE
        WHEN earlier.zone_id IS NULL THEN 'added'
        WHEN later.zone_id IS NULL THEN 'removed'
        ELSE 'rezoned'
    END AS change,
    earlier.zone_id AS old_zone_id,
    later.zone_id AS new_zone_id,
    if(change = 'removed', if(contact.user_left IS NULL, 'moved', 'messaged'), NULL) AS reason
FROM friend_mart earlier
FULL JOIN friend_mart_of_extended_log later USING (user_left, user_right)
LEFT JOIN contact_edges_of_extended_log contact USING (user_left, user_right)
WHERE earlier.zone_id IS DISTINCT FROM later.zone_id
