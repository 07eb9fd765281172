-- uses: geocode_messages
SELECT user_id, city AS zone_id, city_timezone, date
FROM geocode_messages
QUALIFY row_number() OVER (
    PARTITION BY user_id
    ORDER BY date DESC, datetime DESC NULLS LAST, msg_id DESC NULLS FIRST, lat DESC, lon DESC
) = 1
