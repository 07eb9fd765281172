-- Each user's dated messages in order, each with the one before it and the distance from there.
-- uses: geocode_messages
SELECT *,
    CASE WHEN step > 1 THEN 2 * 6371 * asin(sqrt(least(1,
        pow(sin(radians(lat - from_lat) / 2), 2)
        + cos(radians(from_lat)) * cos(radians(lat)) * pow(sin(radians(lon - from_lon) / 2), 2)
    ))) END AS hop_km
FROM (
    SELECT user_id, datetime, date, lat, lon, city,
        row_number() OVER track AS step,
        lag(datetime) OVER track AS from_time,
        lag(city) OVER track AS from_city,
        lag(lat) OVER track AS from_lat,
        lag(lon) OVER track AS from_lon
    FROM geocode_messages
    WHERE datetime IS NOT NULL
    WINDOW track AS (PARTITION BY user_id ORDER BY datetime, msg_id NULLS LAST, lat, lon)
)
