-- uses: geocode_messages
SELECT user_id, city AS act_city, city_timezone, lat, lon, datetime,
    timezone(city_timezone, timezone('UTC', datetime)) AS local_time
FROM geocode_messages
QUALIFY row_number() OVER (
    PARTITION BY user_id
    ORDER BY datetime DESC NULLS LAST, msg_id DESC NULLS FIRST, lat DESC, lon DESC
) = 1
