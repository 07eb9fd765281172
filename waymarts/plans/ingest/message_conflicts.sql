-- uses: located_messages, nearest_city
SELECT user_id, msg_id,
    count(*) AS copies,
    count(DISTINCT (datetime, date, lat, lon)) AS versions,
    count(DISTINCT city) AS city_count,
    min(date) AS first_date,
    max(date) AS last_date,
    first(city ORDER BY datetime NULLS LAST, date, lat, lon) AS kept_city
FROM located_messages JOIN nearest_city USING (lat, lon)
WHERE msg_id IS NOT NULL
GROUP BY user_id, msg_id
HAVING versions >= 2
