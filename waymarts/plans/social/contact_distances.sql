-- uses: contact_edges
WITH placed AS (SELECT * FROM user_positions WHERE abs(lat) <= 90 AND abs(lon) <= 180)
SELECT user_left, user_right,
    2 * 6371 * asin(sqrt(least(1,
        pow(sin(radians(b.lat - a.lat) / 2), 2)
        + cos(radians(a.lat)) * cos(radians(b.lat)) * pow(sin(radians(b.lon - a.lon) / 2), 2)
    ))) AS distance_km,
    111 * sqrt(pow(a.lat - b.lat, 2) + pow(a.lon - b.lon, 2)) AS planar_km
FROM contact_edges JOIN placed a ON a.user_id = user_left JOIN placed b ON b.user_id = user_right
