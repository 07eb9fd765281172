-- uses: current_city of delivered_log
SELECT user_id, coalesce(sent.lat, kept.lat) AS lat, coalesce(sent.lon, kept.lon) AS lon,
    CASE
        WHEN sent.user_id IS NULL THEN 'kept'
        WHEN kept.user_id IS NULL THEN 'inserted'
        ELSE 'updated'
    END AS action
FROM user_positions kept FULL JOIN current_city_of_delivered_log sent USING (user_id)
