-- uses: located_messages, nearest_city
SELECT user_id, city AS act_city, lat, lon, datetime,
    timezone(city_timezone, timezone('UTC', datetime)) AS local_time
FROM located_messages JOIN nearest_city USING (lat, lon)
WHERE datetime IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY user_id ORDER BY datetime DESC, msg_id DESC NULLS FIRST, lat DESC, lon DESC
) = 1
