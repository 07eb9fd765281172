-- The distance between the last positions of every two different users, in both directions.
-- uses: current_city
SELECT a.user_id, b.user_id AS other_id,
    2 * 6371 * asin(sqrt(least(1,
        pow(sin(radians(b.lat - a.lat) / 2), 2)
        + cos(radians(a.lat)) * cos(radians(b.lat)) * pow(sin(radians(b.lon - a.lon) / 2), 2)
    ))) AS distance_km
FROM current_city a JOIN current_city b ON a.user_id <> b.user_id
