-- uses: clean_messages, city_distances, nearest_city
SELECT user_id, msg_id, datetime, allowed.city, allowed.distance_km,
    allowed.city <> nearest_city.city AS reassigned
FROM clean_messages
JOIN nearest_city USING (lat, lon)
JOIN (
    SELECT *
    FROM city_distances
    WHERE city IN ('Sydney', 'Marrowgate', 'Port Ellory')
    QUALIFY row_number() OVER (PARTITION BY lat, lon ORDER BY distance_km, city_id, city) = 1
) allowed USING (lat, lon)
