-- uses: geocode_messages
SELECT
    row_number() OVER (ORDER BY datetime DESC, user_id, msg_id NULLS LAST, lat, lon)::INT AS place,
    user_id, msg_id, datetime, lat, lon, city
FROM geocode_messages
WHERE datetime IS NOT NULL
QUALIFY place <= 50
