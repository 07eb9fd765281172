-- uses: clean_messages, usable_localities
SELECT user_id, msg_id, datetime, best.city_id AS locality_id, best.city AS locality,
    best.distance_km
FROM clean_messages
JOIN (
    SELECT lat, lon, min(struct_pack(distance_km, city_id, city)) AS best
    FROM (
        SELECT *, 2 * 6371 * asin(sqrt(least(1,
            pow(sin(radians(city_lat - lat) / 2), 2)
            + cos(radians(lat)) * cos(radians(city_lat)) * pow(sin(radians(city_lng - lon) / 2), 2)
        ))) AS distance_km
        FROM (SELECT DISTINCT lat, lon FROM clean_messages), usable_localities
    )
    GROUP BY lat, lon
) USING (lat, lon)
